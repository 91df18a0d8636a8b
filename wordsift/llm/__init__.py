"""Operations for preparing language-model training data: cleaning, deduplication, mixing, tokens.

Every operator takes and returns DataFrames.  ``queries`` holds one ready-made
job per operator over a folder of tables.
"""
