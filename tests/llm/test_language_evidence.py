"""The evidence that a language asks for, over all documents."""

import pytest
from pyspark.sql import functions as F

from comeback.llm import language


def test_every_document_counts_for_the_least_evidence(spark):
    full, poor = "the cat sat on the mat with the other cat", "the cat wqxz kvjq zzxw qqpv xkcd vbnq"  # made up, as the German text
    model = language.fit([full, "der hund und die katze auf der matte"] * 20, ["en", "de"] * 20)
    evidence = language.judged(language.presence([full, poor])[0], model)[2]
    assert evidence[1] < evidence[0] / 2
    # The poor texts are the last ones in the order of hashed ids.
    ids = spark.range(6000).orderBy(F.xxhash64("id")).toPandas()["id"].tolist()
    rows = spark.createDataFrame([(i, poor if place >= 5500 else full, "en") for place, i in enumerate(ids)], "doc_id long, text string, lang string")
    assert language.with_least_evidence(model, rows).least == pytest.approx(evidence[1] / 2, rel=1e-2)
