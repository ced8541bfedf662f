"""Operators that prepare text corpora for training language models.

Each takes a DataFrame of documents with an integer `doc_id` and a `text` column. Unless documented
otherwise, the following rules apply:

- Each input row produces one output row with the input columns plus the operator's. An input column
  with the same name as one of the operator's is replaced; no other names are reserved.
- Null text is treated as empty and invalid UTF-8 as U+FFFD. Texts are never truncated.
- Where order matters, documents are ordered by ascending id, with nulls last.
- Duplicate rows get the same result, and empty input produces empty output.

Intermediate tables are written to `spark.checkpoint.dir`, so losing an executor only reruns its tasks.
"""

from placeloom.runtime.shipping import register_pickle_by_value

register_pickle_by_value(__name__)
