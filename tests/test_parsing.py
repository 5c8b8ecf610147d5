from terrasum.plans.footprints import FootprintIngest
from terrasum.sources.features import classify_candidates

RING = "[[[0.0,1.50],[2,1],[2,3],[0.0,1.50]]]"


def classify(spark, *texts):
    df = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    return classify_candidates(df).orderBy("i").collect()


def feature(geometry, more=""):
    return f'{{"type":"Feature",{more}"geometry":{geometry},"properties":{{}}}}'


def test_only_one_whole_object_is_complete(spark):
    good = feature(f'{{"type":"Polygon","coordinates":{RING}}}')
    kinds = [r.kind for r in classify(spark, good, good + '{"a":1}', good + ' xx {"a":1}', good + ',{"a":1}', good[:-1], good + ",")]
    assert kinds == ["polygon"] + ["bad_json"] * 5


def test_a_geometry_that_is_no_object_is_not_a_polygon(spark):
    assert [r.kind for r in classify(spark, feature('"none"'), feature("null"), feature("[1]"))] == ["not_polygon"] * 3


def test_points_are_counted_whatever_they_hold(spark):
    row = classify(spark, feature('{"type":"Polygon","coordinates":[[[0,"x"],[2,1],[2,3],[0,0]],[[1,1]]]}'))[0]
    assert (row.kind, row.n_rings, row.n_points) == ("polygon", 2, 5)


def test_wkt_holds_the_geometry_as_written(spark):
    row = classify(spark, feature(f'{{"type":"Polygon","coordinates":{RING}}}', '"note":{"coordinates":[7,8]},'))[0]
    assert row.geom_wkt == "POLYGON ((0.0 1.50, 2 1, 2 3, 0.0 1.50))"


def test_ingest_does_not_count_vertices_again(spark):
    sources = spark.createDataFrame([("s://h/a.json", None)], "uri string, listed_at timestamp")
    line = '{"type":"Feature","geometry":{"type":"Polygon","coordinates":[[[0,0],[1.50,0],[1,1],[0,0]]]}}'
    lines = spark.createDataFrame([("s://h/a.json", None, None, 0, line)], "uri string, entry string, entry_no int, offset long, line string")
    ingest = FootprintIngest(sources, lines)
    assert not {"n_rings", "n_points"} & set(ingest.candidates.columns)
    assert ingest.footprints().first().geom_wkt == "POLYGON ((0 0, 1.50 0, 1 1, 0 0))"


def test_footprints_are_read_from_the_candidates(spark):
    sources = spark.createDataFrame([("s://h/a.json", None)], "uri string, listed_at timestamp")
    line = '{"type":"Feature","geometry":{"type":"Polygon","coordinates":[[[0.2,0.2],[1.50,0.2],[1,0.7],[0.2,0.2]]]}}'
    lines = spark.createDataFrame([("s://h/a.json", None, None, 0, line)], "uri string, entry string, entry_no int, offset long, line string")
    ingest = FootprintIngest(sources, lines, keep_candidates=True, keep_text=False)
    found = ingest.footprints()
    assert set(found.inputFiles()) <= set(ingest.candidates.inputFiles()) and "geom_wkt" not in found.columns
    assert sorted(t.col for t in found.first().tiles) == [180, 181]
