"""Small document tables that the tests build themselves."""

DOC = "doc_id bigint, text string, lang string, source string, n_chars bigint, key string, block int, held string, best string, kinds string, _key int"


def documents(spark, texts, ids=None, source=None, lang=None):
    """Rows of invented texts, with extra columns whose names operators use inside."""
    ids = ids if ids is not None else range(len(texts))
    rows = [
        (i, t, lang[k] if lang else None, source[k] if source else f"s{k % 3}", None, "k", 1, None, "b", "s", 5)
        for k, (i, t) in enumerate(zip(ids, texts))
    ]
    return spark.createDataFrame(rows, DOC).repartition(3)


ODD_TEXTS = [None, "", " \n\t ", "one", "one", "é" * 5 + " x", "word " * 3000, "a\x0bb\x0cc", "\n\n", "123 !!! ---"]
