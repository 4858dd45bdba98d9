"""Text corpus preparation for language model training: filtering, deduplication, scoring and tokenization.

Operators take a DataFrame of documents with a `text` column and, where documented, an integer `doc_id`. Unless its
docstring says otherwise, each operator

- treats null text as an empty string and never truncates text;
- returns one row per input row, so duplicates are preserved and empty input produces empty output;
- passes through nulls in other columns, including `doc_id`;
- overwrites input columns that share a name with its output columns, and accepts any other column name.
"""
