"""Text preprocessing for language-model training: filter, deduplicate, decontaminate, tokenise, pack and archive.

The operators take DataFrames; :mod:`oddsmith.llm.jobs` applies them to a folder of tables. Nothing else in
the library imports this subpackage.
"""
