"""Preparing text corpora for language-model training.

Each module holds one operator as a function of DataFrames; ``queries`` applies
them to the tables of a data folder. Nothing else in the library imports this
package, so it can be left out of an installation.
"""
