"""Jobs that prepare text documents for training language models.

Every operator takes a DataFrame of documents (``doc_id``, ``text`` and, where
named, ``source`` or ``lang``) and ignores any further columns.  Beside it, a
function of ``(spark, data_dir)`` applies it to a whole extract.
"""
