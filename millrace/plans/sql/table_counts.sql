-- Row count of each stored table.
SELECT 'doc_registry' AS table_name, count(*)::BIGINT AS row_count FROM doc_registry
UNION ALL SELECT 'run_log', count(*)::BIGINT FROM run_log
UNION ALL SELECT 'inspection_facts', count(*)::BIGINT FROM inspection_facts
UNION ALL SELECT 'ncr_facts', count(*)::BIGINT FROM ncr_facts
UNION ALL SELECT 'maintenance_facts', count(*)::BIGINT FROM maintenance_facts
