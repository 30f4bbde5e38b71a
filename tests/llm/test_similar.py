"""How often documents meet before they are compared."""

from tallyroom.llm import similar


def test_long_documents_do_not_meet_at_every_token_of_a_passage(spark, monkeypatch):
    passage = " ".join(f"common{i}" for i in range(960))
    rows = [(i, passage + " " + " ".join(f"own{i}x{k}" for k in range(640))) for i in range(3)]
    met, links = [], similar._links

    def counted(pairs, *args):
        met.append(pairs.count())
        return links(pairs, *args)

    monkeypatch.setattr(similar, "_links", counted)
    found = similar.similar_documents(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted(row.component_id for row in found) == [0, 1, 2]
    assert len(met) == 2 and met[1] == 0
