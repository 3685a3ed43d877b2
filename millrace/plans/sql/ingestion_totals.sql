-- Documents, runs, SUCCESS runs and FAILED or PARTIAL runs.
SELECT (SELECT count(*) FROM doc_registry)::BIGINT AS total_documents,
       count(*)::BIGINT AS total_runs,
       count(*) FILTER (WHERE status = 'SUCCESS')::BIGINT AS successful_runs,
       count(*) FILTER (WHERE status IN ('FAILED', 'PARTIAL'))::BIGINT AS failed_runs
FROM run_log
