"""Property tests: many generated cases per Spark job, checked against plain Python."""

from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from roadcast.functions.numbers import rounded_mean_1dp
from roadcast.functions.scoring import risk_score
from roadcast.operators.matching import best_road_match, containment_join

NAME_ALPHABET = "AB18- ()éß"
names = st.text(alphabet=NAME_ALPHABET, min_size=0, max_size=9)


def py_key(s: str) -> str:
    return "".join(ch for ch in s.upper() if "A" <= ch <= "Z" or "0" <= ch <= "9")


@settings(max_examples=6, deadline=None)
@given(
    corridors=st.lists(names, min_size=1, max_size=8, unique=True),
    roads=st.lists(st.tuples(names, st.integers(0, 300)), min_size=0, max_size=12, unique_by=lambda r: r[0]),
)
def test_containment_and_best_match_equal_brute_force(spark, corridors, roads):
    corr = spark.createDataFrame([(c,) for c in corridors], "corridor string")
    pri = spark.createDataFrame(roads, "road string, incident_count long")
    got = {(r["corridor"], r["road"]) for r in containment_join(corr, pri).collect()}
    want = {(c, r) for c in corridors for r, _ in roads if len(py_key(r)) >= 3 and py_key(r) in py_key(c)}
    assert got == want
    best = {r["corridor"]: r["road"] for r in best_road_match(corr, pri, keep_unmatched=True).collect()}
    assert set(best) == set(corridors)
    for c in corridors:
        cands = [(r, n) for r, n in roads if (c, r) in want]
        if not cands:
            assert best[c] is None
        else:
            top = sorted(cands, key=lambda rn: (-len(rn[0]), -rn[1], rn[0].encode()))[0][0]
            assert best[c] == top


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**9, 10**9), st.integers(1, 10**6)), min_size=1, max_size=60))
def test_rounded_mean_is_exact_half_away_from_zero(spark, pairs):
    df = spark.createDataFrame(pairs, "s long, n long")
    got = [r[0] for r in df.select(rounded_mean_1dp("s", "n")).collect()]
    for (s, n), g in zip(pairs, got):
        q = Fraction(abs(s) * 10, n)
        rounded = int(q + Fraction(1, 2))
        want = (rounded if s >= 0 else -rounded) / 10
        assert g == want


@settings(max_examples=5, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.one_of(st.none(), st.integers(0, 5000)),
            st.one_of(st.none(), st.sampled_from([0, 3, 45, 51, 61, 63, 65, 95, 99, 100])),
            st.one_of(st.none(), st.floats(-50, 120, allow_nan=False)),
            st.one_of(st.none(), st.floats(0, 40, allow_nan=False)),
            st.one_of(st.none(), st.floats(-30, 40, allow_nan=False)),
        ),
        min_size=1,
        max_size=40,
    )
)
def test_score_bounded_and_monotone_in_history(spark, rows):
    df = spark.createDataFrame(rows, "c long, code int, w double, p double, t double")
    more = df.withColumn("c2", F.coalesce(F.col("c"), F.lit(0)) + 50)
    out = more.select(
        risk_score("c", "code", "w", "p", "t").alias("s"), risk_score("c2", "code", "w", "p", "t").alias("s2")
    ).collect()
    for r in out:
        assert 0 <= r["s"] <= 100 and r["s"] <= r["s2"]


json_value = st.one_of(
    st.none(), st.booleans(), st.integers(-10**12, 10**12), st.floats(allow_nan=False, allow_infinity=False, width=32),
    st.text(alphabet="ab 1.-é", max_size=6),
)
reading_keys = st.sampled_from(["ts", "corridor", "lat", "lon", "temp_c", "precip_mm", "wind_kmh", "weather_code", "extra"])


@settings(max_examples=4, deadline=None)
@given(st.lists(st.tuples(st.dictionaries(reading_keys, json_value, max_size=9), st.integers(0, 3)), min_size=1, max_size=40))
def test_landing_reader_agrees_with_line_parser(spark, tmp_path_factory, records):
    import json as _json

    from roadcast.sources.landing import read_landing
    from roadcast.sources.readings import parse_reading_lines

    lines = []
    for rec, cut in records:
        text = _json.dumps(rec)
        # Made-up damage: some lines are cut short, as a partial write would leave them.
        lines.append(text[: max(1, len(text) - 3)] if cut == 0 else ("" if cut == 3 and len(lines) % 5 == 0 else text))
    folder = tmp_path_factory.mktemp("lines")
    (folder / "part.json").write_text("\n".join(lines) + "\n", encoding="utf-8")
    from_files = read_landing(spark, str(folder))
    df = spark.createDataFrame([(line,) for line in lines], "line string")
    from_lines = parse_reading_lines(df, keep=())
    assert sorted(map(tuple, from_files.collect()), key=repr) == sorted(map(tuple, from_lines.collect()), key=repr)
