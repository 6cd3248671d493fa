"""Corpus preprocessing for language-model training. Nothing else in the library depends on this.

Filters:    `toxicity`, `quality_rules`, `quality_classifier`, `near_duplicates`, `decontamination`
Transforms: `secret_scan`, `perspectives`
Outputs:    `piece_sampling`, `token_files`, `sharding`

Operators take DataFrames and the names of their input columns. `queries` applies each operator to
a directory of tables.
"""
