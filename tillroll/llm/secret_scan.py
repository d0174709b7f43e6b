"""Find secrets in texts: known patterns, and any other string that looks random.

The pattern spans are assignments (``token = "..."``), access keys and long
hexadecimal strings. Beside them, every long unbroken string is put to three tests
against ordinary writing, for the alphabet its characters suggest:

- chi-squared: random strings use their alphabet evenly, words do not;
- runs: random strings change between letters, capitals and digits all the time;
- serial correlation: in words vowels and consonants alternate.

The three scores add up to one p-value a string. A Benjamini-Hochberg threshold for
each length class keeps the expected share of false finds below a limit, over
all strings of the corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.common import bound, read_columns, stored

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
UNBROKEN = r"[A-Za-z0-9+/_-]{20,}"

#: Kinds in the order in which spans with the same start stand.
KINDS = ("assign", "access", "hex", "random")

#: Expected share of false finds among the strings reported as random.
FALSE_SHARE = 0.001
#: Lengths at which a new class begins, and the width of a step of -log10 p.
LENGTH_CLASSES, STEP = (20, 28, 40, 64, 128), 0.25
_RUN = 256


def _lengths(strings: Column) -> Column:
    return F.transform(strings, lambda s: F.length(s).cast("long"))


def match_spans(text: Column, pattern: str) -> Column:
    """(start, end, match) of the leftmost non-overlapping matches, in code points, end exclusive."""
    gaps = F.split(text, pattern, -1)
    parts = F.arrays_zip(_lengths(gaps).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"))
    none = F.from_json(F.lit("[]"), "array<struct<start:long,end:long,match:string>>")
    start = F.struct(F.lit(0).cast("long").alias("at"), none.alias("out"))

    def add(acc: Column, part: Column) -> Column:
        begin = acc["at"] + part["gap"]
        end = begin + F.length(part["match"])
        span = F.struct(begin.alias("start"), end.alias("end"), part["match"].alias("match"))
        return F.struct(end.alias("at"), F.concat(acc["out"], F.array(span)).alias("out"))

    def in_runs(found: Column) -> Column:
        # Adding each find to a list of all would copy that list every time, so they are put together in runs.
        def add_run(acc: Column, k: Column) -> Column:
            run = F.aggregate(F.slice(found, k * _RUN + 1, _RUN), F.struct(acc["at"].alias("at"), none.alias("out")), add)
            return bound(run, lambda r: F.struct(r["at"].alias("at"), F.concat(acc["out"], r["out"]).alias("out")))

        return F.aggregate(F.sequence(F.lit(0), F.floor(F.size(found) / _RUN).cast("int")), start, add_run, lambda acc: acc["out"])

    found = bound(F.filter(parts, lambda p: p["match"].isNotNull()), in_runs)
    return F.when(text.rlike(pattern), found).otherwise(none)


def randomness(string: Column) -> Column:
    """-log10 of an upper bound of the chance that ordinary writing looks so random; 0 if it does not at all."""
    n = F.length(string).cast("double")
    chars = F.split(string, "")
    lower, upper, digit = (string.rlike(p) for p in ("[a-z]", "[A-Z]", "[0-9]"))
    kinds = lower.cast("int") + upper.cast("int") + digit.cast("int")
    size = (F.when(string.rlike("^([0-9a-f]+|[0-9A-F]+)$"), 16.0).when(string.rlike("^[A-Z2-7]+$") & digit, 32.0)
            .when(kinds == 1, 26.0).when(string.rlike("[+/_-]"), 64.0).when(lower & upper, 62.0).otherwise(36.0))
    squares = F.aggregate(F.array_distinct(chars), F.lit(0.0), lambda acc, c: acc + F.pow(
        n - F.length(F.replace(string, c, F.lit(""))), F.lit(2.0)))
    # In words the chance that two characters agree is about 0.07, in words of a to f about 0.17.
    uneven = size * F.when(size == 16.0, 0.17).otherwise(0.07) - 1
    chi = size / n * squares - n
    z_chi = (size - 1 + n * uneven - chi) / F.sqrt(2 * (size - 1) + 4 * n * uneven)
    runs = F.length(F.regexp_replace(string, "([a-z]+|[A-Z]+|[0-9]+|[+/_-]+)", ".")).cast("double")
    z_runs = F.when(kinds > 1, (runs - 1 - (n - 1) * 0.15) / F.sqrt((n - 1) * 0.15 * 0.85)).otherwise(0.0)
    vowel = F.translate(F.lower(string), "eiou", "aaaa")
    vowels = n - F.length(F.replace(vowel, F.lit("a"), F.lit("")))
    pairs = n - F.length(F.regexp_replace(vowel, "a(?=a)", ""))
    spread = n * vowels - vowels * vowels
    z_serial = F.when(spread > 0, ((n * pairs - vowels * vowels) / spread + 0.35) * F.sqrt(n)).otherwise(0.0)
    # Runs and correlation only support what the alphabet shows: identifiers also change case a lot.
    z = (z_chi + F.least(z_runs, 2 * F.greatest(z_chi, F.lit(0.0))) + F.least(z_serial, F.greatest(z_chi, F.lit(0.0)))) / F.sqrt(F.lit(3.0))
    return F.when((z > 0) & (lower | upper), z * z / 2 / F.log(F.lit(10.0)) + F.log10(F.lit(2.0))).otherwise(0.0)


def _length_class(n: Column) -> Column:
    out = F.lit(0)
    for k, least in enumerate(LENGTH_CLASSES):
        out = F.when(n >= least, k).otherwise(out)
    return out


def evidence_thresholds(scored: DataFrame, false_share: float = FALSE_SHARE) -> list[float]:
    """The least evidence reported in each length class, from all (length_class, evidence) rows."""
    counts = (scored.groupBy("length_class", F.floor(F.least("evidence", F.lit(40.0)) / STEP).cast("int").alias("step"))
              .count().collect())  # at most one row for each class and step
    out = []
    for k in range(len(LENGTH_CLASSES)):
        steps = sorted(((r["step"], r["count"]) for r in counts if r["length_class"] == k), reverse=True)
        total, above, least = sum(n for _, n in steps), 0, float("inf")
        for step, n in steps:
            above += n
            if total * 10 ** (-step * STEP) <= false_share * above:
                least = step * STEP
        out.append(least)
    return out


def scan_secrets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, spans) for each row; spans are sorted (start, rank, end, kind), in code points, end exclusive.

    A null text is empty. Random strings are reported only where no pattern span
    lies. Rows may repeat and ids may be null: each row is scanned by itself.
    """
    text = F.col("text")

    def named(kind: str, spans: Column) -> Column:
        return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(KINDS.index(kind)).alias("rank"),
                                                     s["end"].alias("end"), F.lit(kind).alias("kind")))

    long_value = lambda s: F.length(F.regexp_extract(s["match"], ASSIGN, 2)) >= 6
    base = F.concat(named("assign", F.filter(match_spans(text, ASSIGN), long_value)),
                    named("access", match_spans(text, ACCESS)), named("hex", match_spans(text, HEX)))
    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text"))
    # Access keys and hexadecimal strings lie within an unbroken string; only assignments need their places compared.
    assigned = F.filter("base", lambda b: b["kind"] == "assign")
    apart = lambda s: ~s["match"].rlike(f"{ACCESS}|{HEX}") & ~F.exists("assigned", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))
    rows = rows.select("id", base.alias("base"), match_spans(text, UNBROKEN).alias("strings")).withColumn("assigned", assigned)
    scored = F.transform(F.filter("strings", apart), lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), _length_class(s["end"] - s["start"]).alias("length_class"),
        randomness(s["match"]).alias("evidence")))
    found = stored(rows.select("id", "base", scored.alias("strings")), "secret-spans")
    least = evidence_thresholds(found.select(F.explode("strings").alias("s")).select("s.length_class", "s.evidence"))
    bar = F.array(*map(F.lit, least))
    random = F.filter("strings", lambda s: s["evidence"] >= F.get(bar, s["length_class"]))
    return found.select(F.col("id").alias(id_column), F.array_sort(F.concat("base", named("random", random))).alias("spans"))


def redact(text: Column, spans: Column, mark: str = "[SECRET]") -> Column:
    """The text with ``mark`` in place of every span; overlapping spans get one mark."""
    def cut_run(acc: Column, k: Column) -> Column:
        # Finding a place takes a walk from the start, so each run of spans gets its own section of the text.
        run = F.slice(spans, k * _RUN + 1, _RUN)
        section = F.substring(text, (acc["at"] + 1).cast("int"),
                              (F.array_max(F.transform(run, lambda s: s["end"])) - acc["at"]).cast("int"))

        def cut_section(section: Column) -> Column:
            def cut(done: Column, span: Column) -> Column:
                kept = F.substring(section, (done["at"] - acc["at"] + 1).cast("int"), (span["start"] - done["at"]).cast("int"))
                return F.struct(F.greatest(done["at"], span["end"]).alias("at"), F.when(
                    span["start"] >= done["at"], F.concat(done["out"], kept, F.lit(mark))).otherwise(done["out"]).alias("out"))

            return F.aggregate(run, F.struct(acc["at"].alias("at"), F.lit("").alias("out")), cut)

        return bound(bound(section, cut_section), lambda r: F.struct(r["at"].alias("at"), F.concat(acc["out"], r["out"]).alias("out")))

    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("out"))
    runs = F.filter(F.sequence(F.lit(0), F.floor(F.size(spans) / _RUN).cast("int")), lambda k: k * _RUN < F.size(spans))
    return F.aggregate(runs, start, cut_run, lambda acc: F.concat(
        acc["out"], F.substring(text, (acc["at"] + 1).cast("int"), F.length(text))))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts by kind, and all spans as kind:start:end."""
    found = scan_secrets(read_columns(spark, data_dir, "documents", "doc_id", "text"))
    told = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("spans", lambda s: s["kind"] != "random")
    return found.select("doc_id", *map(count, KINDS[:-1]), F.sha2(told(base), 256).alias("base_sha256"), told(F.col("spans")).alias("spans"),
                        count(KINDS[-1]))
