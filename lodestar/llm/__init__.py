"""Operations that prepare large text collections for model training.

Each module holds one operation with a general interface (any DataFrame, any
column names) and one function of ``(spark, folder)`` that applies it to the
whole stored ``documents`` table.
"""
