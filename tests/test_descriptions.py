import math
import os
import re
import unicodedata
from collections import Counter

import pytest
from tessera.plans import catalog as jobs
from tests.compare import assert_same, duck_views

SCHEMA = "row_id long, id long, title string, overview string, extra string"


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_similar_catalog_movies_match_sql(spark, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(jobs.similar_catalog_movies(spark, data_dir), duck_views(data_dir), jobs.SIMILAR_CATALOG_MOVIES_SQL)


def _plain_lists(rows, k):
    newest = {i: text for _, i, _, text, _ in sorted(rows, key=lambda r: r[0]) if i is not None}
    words = lambda text: re.findall(r"[^\W_]+", unicodedata.normalize("NFC", text or "").lower())
    counts = {i: Counter(words(text)) for i, text in newest.items() if words(text)}
    spread = Counter(word for found in counts.values() for word in found)
    weights = {i: {w: n * math.log(len(counts) / spread[w]) for w, n in c.items()} for i, c in counts.items()}
    length = {i: math.sqrt(sum(x * x for x in w.values())) for i, w in weights.items()}
    lists = set()
    for i, one in weights.items():
        found = []
        for j, other in weights.items():
            product = sum(x * other.get(w, 0) for w, x in one.items())
            if i != j and product > 0:
                found.append((-round(product / length[i] / length[j], 9), j))
        lists |= {(i, rank, j, round(-s, 8)) for rank, (s, j) in enumerate(sorted(found)[:k], start=1)}
    return lists
