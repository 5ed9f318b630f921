"""Operations that prepare documents for training language models.

Each module is one operation over DataFrames; ``queries`` applies them to the stored
tables of a folder.
"""
