"""Operators that prepare a text corpus for training language models.

| Task | Module |
|---|---|
| Filter URLs by rules and host reputation | `url_filter` |
| Write and read WARC archives | `warc` |
| Extract a page's main text | `main_text` |
| Learn and apply quality rules | `quality` |
| Score toxicity | `toxicity` |
| Find near duplicates | `jaccard_join` |
| Detect benchmark contamination | `decontamination` |
| Encode and decode tokens; count tokens | `bpe`; `token_counts` |
| Write token IDs to compressed files | `token_files` |

`queries` applies each operator to the input tables. Nothing else in the library imports this package.
"""
