"""The corpus pipeline over the odd copy of the tables: columns, decisions and nulls."""

from __future__ import annotations

import corpus_pipeline
from loadlens.llm import decontaminate
from loadlens.sources.tables import read_table


def test_stages_keep_columns_and_decide(spark, odd):
    docs = read_table(spark, odd, "documents")
    seen = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        columns = docs.columns
        docs = corpus_pipeline.common.saved(stage(spark, docs, odd), "test_stage")
        assert docs.columns == columns
        seen.append(docs.count())
    assert seen == sorted(seen, reverse=True) and seen[1] < seen[0] and seen[2] < seen[1] and seen[-1] > 500
    assert decontaminate.find_leaks(docs, read_table(spark, odd, "benchmark")).count() == 0
    assert len({r.doc_id for r in docs.collect()}) == seen[-1]
    last = corpus_pipeline.run(spark, odd)
    assert last.count() == seen[-1] and last.columns == [*docs.columns, "token_ids"]
