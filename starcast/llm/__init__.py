"""Text corpus and embedding preprocessing for language-model training.

Documents are rows with an integer ``doc_id`` and a string ``text``; vectors are rows with an
integer ``vec_id`` and an ``embedding``. Other columns may have any name. Operators that return
their input rows pass those columns through, unless a result column of the same name replaces one.
"""
