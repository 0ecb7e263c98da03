"""Quoted benchmark items: copies, copies with other figures, and texts that only look alike."""

from cargoledger.llm.decontaminate import quoted_items

ITEM = "A train leaves Oslo with 120 people and after 3 hours it reaches the town where Anna waits with 45 bags, so how many bags per person did Anna bring"
AGAIN = ITEM.replace("Oslo", "Rome").replace("120", "80").replace("Anna", "Peter").replace("45", "12.5").replace("3 hours", "9 minutes")
MIXED_UP = ITEM.replace("Anna waits", "Peter waits").replace("Anna bring", "Karl bring").replace("120", "7")


def test_quotes(spark):
    filler = "some words that stand around the quoted passage in this long document " * 5
    docs = [(1, f"{filler}\n{ITEM}. {filler}"), (2, filler + AGAIN), (3, filler), (4, None), (5, ""), (6, "A train leaves"), (7, ITEM[:70]),
            (None, ITEM), (8, (ITEM + " ") * 30), (9, "one two"), (9, "é" * 9000)]
    frame = spark.createDataFrame([(t, i, "x") for i, t in docs], "text string, doc_id long, item_id string").repartition(2)
    items = spark.createDataFrame([(10, ITEM), (10, ITEM), (11, "too short"), (12, None), (None, filler), (13, "completely different question about the weather in the north of the country")], "item_id long, text string")
    got = {r.doc_id: (r.item_id, round(r.coverage, 3), r.changed) for r in quoted_items(frame, items).collect()}
    assert set(got) == {1, 2, 8}
    assert got[1] == (10, 1.0, 0.0)
    assert got[2][0] == 10 and got[2][1] > 0.9 and got[2][2] > 0.8


def test_inconsistent_fillers_are_no_quote(spark):
    item = "when Anna met Karl the dog of Anna ran to Karl and then Anna gave Karl a bone that Anna took from Karl"
    names = iter("Bea Tom Eva Jim Ada Ben Liv Sam Ida Max".split())
    other = " ".join(next(names) if w in ("Anna", "Karl") else w for w in item.split())
    swapped = item.replace("Anna", "Bea").replace("Karl", "Tom")
    docs = spark.createDataFrame([(1, other), (2, swapped)], "doc_id long, text string")
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    assert [r.doc_id for r in quoted_items(docs, items).collect()] == [2]


def test_copies_are_judged_one_by_one(spark):
    trains = ("A train travels 60 miles in 2 hours. Another train travels 80 miles in 3 hours. A third train travels 95 miles in 4 hours. "
              "Which train travels most miles in an hour")
    docs = [(1, f"here it is: {trains}"), (2, f"{ITEM}. {AGAIN}."), (3, f"{AGAIN}. {MIXED_UP}. {ITEM}."), (4, ITEM[:75] + " and now a word from our sponsor" + ITEM[75:] + ". " + AGAIN)]
    items = spark.createDataFrame([(1, trains), (2, ITEM)], "item_id long, text string")
    got = {(r.doc_id, r.item_id): (r.coverage, r.changed) for r in quoted_items(spark.createDataFrame(docs, "doc_id long, text string"), items).collect()}
    assert set(got) == {(1, 1), (2, 2), (3, 2), (4, 2)}
    assert got[1, 1] == got[2, 2] == got[3, 2] == (1.0, 0.0)


def test_items_without_windows_are_found_whole(spark):
    texts = ["Compute 12 + 7 * 3 - 4.", "静かな湖のほとりに立つ古い家には誰が住んでいますか", "ใครอาศัยอยู่ในบ้านเก่าริมทะเลสาบ", "Name two rivers"]
    items = spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")
    docs = [(i, f"Before it, {t} and after") for i, t in enumerate(texts)] + [(4, "問題。" + texts[1] + "答えは次のページ"), (5, "Compute 12 + 7 * 3 - 5."), (6, "Name two"), (7, "rivers"), (8, "静かな家")]
    got = {(r.doc_id, r.item_id, r.coverage) for r in quoted_items(spark.createDataFrame(docs, "doc_id long, text string").coalesce(1), items).collect()}
    assert got == {(0, 0, 1.0), (1, 1, 1.0), (2, 2, 1.0), (3, 3, 1.0), (4, 1, 1.0)}


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([], "item_id long, text string")
    assert quoted_items(docs, items).collect() == []


def test_planted_items_are_found(spark, sf001):
    """Every document that holds a whole benchmark text is reported for it."""
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    items = {r.item_id: r.text for r in spark.read.parquet(f"{sf001}/benchmark.parquet").collect()}
    want = {(d, i) for d, t in docs.items() for i, x in items.items() if x in t}
    from cargoledger.llm.decontaminate import benchmark_quotes
    got = {(r.doc_id, r.item_id) for r in benchmark_quotes(spark, sf001).collect()}
    assert want and want <= got
    assert len(got - want) <= 2
