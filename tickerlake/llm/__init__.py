"""Text preprocessing for language models: filtering, deduplication, scoring, tokenization, packing.

Documents are rows with an integer `doc_id` and a `text` column. Unless documented otherwise:

- null text is treated as an empty string, and text is never truncated;
- documents are ordered by `doc_id`, nulls last, with a hash of the text as the tiebreaker;
- each input row produces one output row, and rows with the same id and text get the same result;
- other columns pass through, unless overwritten by an output column of the same name;
- empty input produces empty output.
"""
