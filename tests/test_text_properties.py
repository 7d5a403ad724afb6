"""Text expressions against plain-Python versions on generated strings, including spaces, newlines,
accented letters and characters outside the Basic Multilingual Plane."""

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tablecraft.functions import text as tf
from tablecraft.plans.products import reverse_words_py

ALPHABET = st.sampled_from(list("ab Zé\n,|@-") + ["😀", "日"])
TEXTS = st.lists(st.one_of(st.none(), st.text(alphabet=ALPHABET, max_size=12)), min_size=1, max_size=20)


def char_counts_py(s):
    return "".join(f"{c}{n}" for c, n in sorted(Counter(s).items()))


def mask_email_py(e):
    if e is None or "@" not in e:
        return None
    local, domain = e.split("@", 1)
    if len(local) == 1:
        tail = "**"
    elif len(local) == 2:
        tail = "*" + local[-1]
    else:
        tail = local[-2:]
    return local[:1] + "*" * 10 + tail + "@" + domain


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=TEXTS)
def test_text_expressions_match_python(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, t string")
    out = df.select("i", tf.char_frequency("t").alias("c"), tf.reverse_words("t").alias("r"),
                    tf.mask_email("t").alias("m"), tf.exactly_one_at("t").alias("a")).orderBy("i").collect()
    for row, v in zip(out, values):
        if v is None:
            assert row["c"] is None and row["r"] is None and row["m"] is None and row["a"] is None
            continue
        assert row["c"] == char_counts_py(v)
        assert row["r"] == reverse_words_py(v)
        assert row["m"] == mask_email_py(v)
        assert row["a"] == (v.count("@") == 1)


LOG_PIECES = st.lists(
    st.one_of(
        st.sampled_from(["client: 1.2.3.4", " server: a.b ", "host: \"h\"", "request: \"GET /\"", "upstream: u",
                         "excess: 1.5", "server:", "\n client: x", "boom", ""]),
        st.text(alphabet=st.sampled_from(list("ab :\"\n")), max_size=6),
    ),
    min_size=1, max_size=6,
)


def parse_log_py(msg):
    pieces = [p.strip() for p in msg.replace('"', "").split(",")]
    out = {"message": pieces[0]}
    for label in ("excess", "client", "server", "request", "host"):
        hit = next((p for p in pieces[1:] if p.startswith(label + ":")), None)
        out[label] = None if hit is None else hit[len(label) + 1:].strip()
    return out


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(messages=st.lists(LOG_PIECES.map(", ".join), min_size=1, max_size=10))
def test_log_parsing_matches_python(spark, messages):
    from tablecraft.operators.text import parse_log_fields

    df = spark.createDataFrame([(i, m) for i, m in enumerate(messages)], "i int, m string")
    rows = parse_log_fields(df, "m").orderBy("i").collect()
    for row, m in zip(rows, messages):
        want = parse_log_py(m)
        assert {k: row[k] for k in want} == want
