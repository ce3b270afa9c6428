"""Quality rules: counts and n-gram ratio against plain loops, and the verdict on held-out texts."""

import math
import random
import re
from collections import Counter

from tillroll.llm import quality


def test_counts_ratio_and_verdict(spark):
    draw = random.Random(3)
    kinds = ["river stone house garden window table letter morning".split(), "buy cheap now click win $$$ free|offer #1".split()]
    texts = {i: " ".join(draw.choices(kinds[i % 2] + ["the", "and"], k=draw.randint(60, 90)) + [f"n{i}"]) for i in range(240)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1 - i % 2, 0) for i in range(160)], "doc_id long, quality int, toxic int")
    model = quality.fit(docs, labels)
    found = {row.doc_id: row for row in quality.score_documents(docs, model).collect()}
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        assert (found[i].n_words, found[i].word_chars) == (len(words), sum(map(len, words)))
        assert found[i].n_symbols == len(re.findall(r"[#*$%&|<>]", text))
    judged = [row for i, row in found.items() if i >= 160 and not row.base_failed]
    assert len(judged) > 20 and all(row.kept == (row.doc_id % 2 == 0) for row in judged)

    def buckets(chosen):
        return Counter(bucket for i in chosen for bucket in quality.ngram_buckets(quality._hashes(texts[i].split())).tolist())

    trusted = [row.doc_id for row in labels.filter("quality = 1 AND xxhash64(doc_id, 'half') % 2 = 0").collect()]
    raw, target = buckets(texts), buckets(trusted)
    share = target.total() / raw.total()
    for bucket, n in raw.items():
        ratio = math.log((target[bucket] + quality.PRIOR_COUNT) / (n * share + quality.PRIOR_COUNT))
        assert math.isclose(model.ratio[bucket], ratio, abs_tol=1e-9)
