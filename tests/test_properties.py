"""Operators against brute-force Python versions on random small inputs (NULLs and repeats included)."""

from __future__ import annotations

from collections import Counter, defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st

from relata.functions.text import field, trimmed_field
from relata.operators import fill_from_peers, keep_first, row_audit, running_total

TEXT = st.one_of(st.none(), st.sampled_from(["", "a", "b", "a ", "B", "10", "9", " x y "]))
SMALL_INT = st.one_of(st.none(), st.integers(0, 3))
EXAMPLES = settings(max_examples=12, deadline=None)


def _order(v):
    return (v is not None, v if v is not None else "")


@EXAMPLES
@given(st.lists(st.tuples(TEXT, TEXT, TEXT), max_size=12))
def test_keep_first(spark, rows):
    df = spark.createDataFrame(rows, "k string, id string, rest string")
    got = sorted(map(tuple, keep_first(df, ["k"], ["id"]).collect()), key=repr)
    best = {}
    for r in rows:
        if r[0] not in best or tuple(map(_order, r[1:])) < tuple(map(_order, best[r[0]][1:])):
            best[r[0]] = r
    assert got == sorted(best.values(), key=repr)


@EXAMPLES
@given(st.lists(st.tuples(TEXT, TEXT), max_size=12))
def test_fill_from_peers(spark, rows):
    df = spark.createDataFrame(rows, "k string, v string")
    got = Counter(map(tuple, fill_from_peers(df, "k", "v").collect()))
    smallest = {}
    for k, v in rows:
        if k is not None and v is not None and (k not in smallest or v < smallest[k]):
            smallest[k] = v
    expected = Counter((k, v if v is not None else smallest.get(k)) for k, v in rows)
    assert got == expected


@EXAMPLES
@given(st.lists(st.tuples(st.sampled_from(["a", "b"]), SMALL_INT,
                          st.one_of(st.none(), st.integers(-3, 5))), max_size=12))
def test_running_total(spark, rows):
    df = spark.createDataFrame(rows, "k string, t int, x int")
    got = Counter(map(tuple, running_total(df, ["k"], "t", "x", "total").collect()))
    by_key = defaultdict(list)
    for r in rows:
        by_key[r[0]].append(r)
    expected = Counter()
    for k, t, x in rows:
        # Spark orders NULL first in ascending order: a NULL time precedes every time.
        before = [xx for kk, tt, xx in by_key[k] if (tt is None or (t is not None and tt <= t))
                  and xx is not None and not (t is None and tt is not None)]
        expected[(k, t, x, sum(before) if before else None)] += 1
    assert got == expected


@EXAMPLES
@given(st.lists(st.tuples(SMALL_INT, TEXT), max_size=15))
def test_row_audit(spark, rows):
    r = row_audit(spark.createDataFrame(rows, "a int, b string")).collect()[0]
    assert (r.rows, r.distinct_rows) == (len(rows), len(set(rows)))


@EXAMPLES
@given(st.lists(TEXT, max_size=10))
def test_fields(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [tuple(r) for r in df.select(field("s", " ", 1), field("s", " ", 2), trimmed_field("s", " ", 2)).collect()]

    def part(s, n):
        if s is None:
            return None
        pieces = s.split(" ")
        return pieces[n - 1] if n <= len(pieces) else ""

    expected = [(part(v, 1), part(v, 2), None if v is None else part(v, 2).strip(" ")) for v in values]
    assert got == expected


MONTHS = ["January", "February", "March", "April", "May", "June", "July", "August",
          "September", "October", "November", "December"]


def _expected_date(text):
    import datetime as dt
    import re
    if text is None:
        return None
    norm = re.sub(" +", " ", text.strip(" "))
    m = re.fullmatch(r"([A-Za-z]+) ([0-9]{1,2}), ([0-9]{4})", norm)
    if not m:
        return None
    names = [n.lower() for n in MONTHS]
    if m.group(1).lower() not in names:
        return None
    try:
        return dt.date(int(m.group(3)), names.index(m.group(1).lower()) + 1, int(m.group(2))).isoformat()
    except ValueError:
        return None


DATE_TEXT = st.one_of(
    st.none(),
    st.builds(lambda mo, case, day, pad, year, sp: f"{sp}{case(mo)}{sp} {day:0{pad}d}, {year}{sp}",
              st.sampled_from(MONTHS + ["Sept", "Mar"]),
              st.sampled_from([str, str.upper, str.lower]),
              st.integers(0, 32), st.sampled_from([1, 2, 3]), st.integers(1990, 2030),
              st.sampled_from(["", " ", "  "])),
    st.sampled_from(["", "2019-03-07", "March 7,2019", "March 7, 19"]))


@EXAMPLES
@given(st.lists(DATE_TEXT, max_size=12))
def test_long_dates_against_python(spark, texts):
    from relata.functions.dates import iso_date_text, parse_long_date
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(iso_date_text(parse_long_date("s"))).collect()]
    assert got == [_expected_date(t) for t in texts]


AMOUNT_TEXT = st.one_of(st.none(), st.from_regex(r"\A\$?[0-9,]{0,9}\Z"), st.sampled_from(["1.5", " 12 ", "$"]))


@EXAMPLES
@given(st.lists(AMOUNT_TEXT, max_size=12))
def test_amounts_against_python(spark, texts):
    import re

    from relata.functions.numeric import parse_amount

    def expected(t):
        if t is None:
            return None
        s = t.strip(" ")
        if not re.fullmatch(r"\$?([0-9]+|[0-9]{1,3}(,[0-9]{3})+)", s):
            return None
        return int(s.replace("$", "").replace(",", ""))

    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(parse_amount(df.s)).collect()]
    assert got == [expected(t) for t in texts]


SHOP_ROW = st.tuples(st.sampled_from(["t1", "t2"]), st.sampled_from(["C1", "C2", None]),
                     st.sampled_from(["Ana Ruiz", "Ana  Ruiz", None]), st.sampled_from(["S", "T"]),
                     st.sampled_from(["I1", "I2", None]), st.sampled_from([1.5, 2.0, None]))


@EXAMPLES
@given(st.lists(SHOP_ROW, max_size=10))
def test_lossless_check_against_literal_join(spark, rows):
    import datetime as dt

    from relata.plans import normalization as norm
    from relata.schemas import SHOP_TRANSACTIONS
    # Transaction rows made up for the test.
    full = [(tid, dt.datetime(2021, 3, 1), cid, name, state, item, "d", price, 0.1)
            for tid, cid, name, state, item, price in rows]
    df = spark.createDataFrame(full, SHOP_TRANSACTIONS)
    got = norm.lossless_join_check(df).collect()[0]
    split = norm.split_name(df)
    joined = (norm.fact(df).join(norm.customers(split), "customerid")
              .join(norm.items(df), "item").select(*split.columns))
    literal = norm.multiset_compare(split, joined).collect()[0]
    assert (got.split_rows, got.joined_rows, got.lossless) == (literal.a_rows, literal.b_rows, literal.equal)
