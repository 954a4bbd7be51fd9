"""Text corpus preprocessing for language model training.

Operators take DataFrames with `doc_id` and `text`, or `page_id`, `url` and `html`. Those that add
columns overwrite any input column of the same name and pass all other columns through.
"""
