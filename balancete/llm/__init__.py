"""Training-data operators over text documents: sharding, token counts,
deduplication, language identification, quality rules, mixing and packing.

Every operator takes DataFrames and column names; the functions taking
``(spark, folder)`` apply one to the whole ``documents`` table of a folder.
"""
