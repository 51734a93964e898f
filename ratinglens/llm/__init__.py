"""Operations that prepare text for training language models.

Each module holds one operation on a DataFrame of documents (columns `doc_id`,
`text`, and others where said) or logged conversations; `queries` applies them
to the tables of a data folder. Texts are worked on as flat numpy arrays inside
Arrow-batched functions (`word_arrays`), everything between documents is done
by Spark joins and aggregations.
"""
