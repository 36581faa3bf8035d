"""Secrets in documents: known forms by pattern, others by how random they look.

Three patterns find assigned passwords and keys, cloud access key ids, and long hex
strings. All other long tokens are judged by two character Markov models, one of
random strings and one of ordinary identifiers: a token is a secret if its characters
follow one another more likely in random strings, by ``MIN_RATIO`` per character on
average. The models learn from labelled samples; by default the values that the patterns
find and encoded digests are the random strings, and the words of sampled documents and
a list of long words and identifiers the ordinary ones.

Everything is built from column functions, so the work stays in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stopcast.llm.common import documents, text_or_empty, written

ASSIGNED = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = r"AKIA[A-Z0-9]{12,}"
LONG_HEX = r"[0-9a-f]{32,}"
#: Tokens of 16 or more characters, judged by the models.
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}"
#: Shorter tokens, which the models never judge.
ORDINARY = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{4,15}(?![A-Za-z0-9+/_=-])"
MIN_ASSIGNED = 8
#: Least mean log-likelihood ratio of a secret, in nats per character.
MIN_RATIO = 0.75
#: Documents whose words stand for ordinary identifiers.
SAMPLE_DOCUMENTS = 2_000
#: Random strings added to the values found by pattern, so that letters of every kind are among them.
RANDOM_SAMPLES = 5_000
#: Long words and identifiers in their usual styles, which a sample of documents may lack.
IDENTIFIERS = """
internationalization responsibilities Geschwindigkeitsbegrenzung anticonstitutionnellement desafortunadamente
getElementsByClassName createDataFrameFromRows NullPointerException AbstractUserAccountFactory XMLHttpRequestEventTarget
customer_shipping_address total_amount_including_tax test_reading_of_empty_tables MAX_CONNECTIONS_PER_HOST DEFAULT_TIMEOUT_SECONDS
state-of-the-art-solutions background-color-transparent content/uploads/images/header /usr/local/share/documents/readme
---------------------------------------- ======================================== ________________________________________
""".split()
#: Times that each of them counts.
IDENTIFIER_WEIGHT = 100
MASK = "[REDACTED]"
#: Matches whose places are added up together.
CHUNK_MATCHES = 256

_FOUND = "array<struct<start:int,end:int,value:string>>"
_SYMBOLS = 128


def occurrences(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches as ``(start, end, value)`` in characters, end exclusive.

    Places are added up in chunks of matches first and then over the chunks, so that no long list
    is copied for every match.
    """
    pieces = F.arrays_zip(F.transform(F.split(text, pattern, -1), F.length).alias("before"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"))

    def step(seen: Column, piece: Column) -> Column:
        start = seen["at"] + piece["before"]
        end = start + F.coalesce(F.length(piece["value"]), F.lit(0))
        match = F.array(F.struct(start.alias("start"), end.alias("end"), piece["value"].alias("value")))
        return F.struct(end.alias("at"), F.when(piece["value"].isNull(), seen["found"]).otherwise(F.concat(seen["found"], match)).alias("found"))

    def shift(seen: Column, chunk: Column) -> Column:
        moved = F.transform(chunk["found"], lambda m: F.struct(
            (m["start"] + seen["at"]).alias("start"), (m["end"] + seen["at"]).alias("end"), m["value"].alias("value")))
        return F.struct((seen["at"] + chunk["at"]).alias("at"), F.concat(seen["found"], F.array(moved)).alias("found"))

    nothing = F.array().cast(_FOUND)
    start = F.struct(F.lit(0).alias("at"), nothing.alias("found"))
    begin = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{_FOUND}>").alias("found"))

    def chunked(every: Column) -> Column:
        numbers = F.sequence(F.lit(0), F.floor((F.size(every) - 1) / CHUNK_MATCHES).cast("int"))
        chunks = F.transform(numbers, lambda n: F.aggregate(F.slice(every, n * CHUNK_MATCHES + 1, F.lit(CHUNK_MATCHES)), start, step))
        return F.aggregate(chunks, begin, shift, lambda seen: F.flatten(seen["found"]))

    # The pieces are bound to a name, as they would else be cut anew for every chunk.
    found = F.get(F.transform(F.array(pieces), chunked), F.lit(0))
    return F.when(text.rlike(pattern), found).otherwise(nothing)


def _codes(token: Column) -> Column:
    """Each pair of neighbouring characters as one number; the start of the token counts as character 0."""
    symbols = F.transform(F.split(token, ""), lambda c: F.ascii(c) % _SYMBOLS)
    return F.zip_with(F.concat(F.array(F.lit(0)), F.slice(symbols, 1, F.size(symbols) - 1)), symbols, lambda a, b: a * _SYMBOLS + b)


def randomness_model(samples: DataFrame) -> DataFrame:
    """One row with ``ratios``: per pair of characters, how much likelier it is in random strings.

    ``samples`` has ``token`` and a boolean ``random``. The ratios are logarithms of
    transition probabilities with one added to every count.
    """
    spark = samples.sparkSession
    counted = (
        samples.where("length(token) > 0")
        .select("random", F.explode(_codes(F.col("token"))).alias("code"))
        .groupBy("code")
        .agg(F.count_if("random").alias("in_random"), F.count_if(~F.col("random")).alias("in_plain"))
    )
    every = spark.range(_SYMBOLS * _SYMBOLS).select(F.col("id").cast("int").alias("code"))
    known = every.join(counted, "code", "left").fillna(0).withColumn("previous", F.floor(F.col("code") / _SYMBOLS))
    totals = known.groupBy("previous").agg(F.sum("in_random").alias("all_random"), F.sum("in_plain").alias("all_plain"))
    chance = lambda kind: F.log((F.col(f"in_{kind}") + 1) / (F.col(f"all_{kind}") + _SYMBOLS))
    ratios = known.join(totals, "previous").select(F.struct("code", (chance("random") - chance("plain")).alias("ratio")).alias("entry"))
    return ratios.agg(F.array_sort(F.collect_list("entry"))["ratio"].alias("ratios"))


def _of_kind(found: Column, rank: int, kind: str) -> Column:
    """Matches as spans that sort by start and then by the rank of their kind."""
    return F.transform(found, lambda m: F.struct(
        m["start"].alias("start"), F.lit(rank).alias("rank"), m["end"].alias("end"), F.lit(kind).alias("kind"), m["value"].alias("value")))


def known_secrets(text: Column) -> Column:
    """Matches of the three patterns, ordered by start and kind, each with its ``kind`` and secret ``value``."""
    assigned = F.filter(
        F.transform(occurrences(text, ASSIGNED), lambda m: m.withField("value", F.regexp_extract(m["value"], ASSIGNED, 2))),
        lambda m: F.length(m["value"]) >= MIN_ASSIGNED,
    )
    kinds = [("assign", assigned), ("access", occurrences(text, ACCESS_KEY)), ("hex", occurrences(text, LONG_HEX))]
    return F.array_sort(F.concat(*[_of_kind(found, rank, kind) for rank, (kind, found) in enumerate(kinds)]))


def default_samples(docs: DataFrame, found: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """Labelled tokens: values found by pattern and digests are random, identifiers and short words of sampled documents are not."""
    spark = docs.sparkSession
    digest = F.rtrim(F.base64(F.unhex(F.sha2(F.col("id").cast("string").cast("binary"), 256))), F.lit("="))
    secret = found.select(F.explode("known.value").alias("token")).union(spark.range(RANDOM_SAMPLES).select(digest))
    chosen = found.where(~F.exists("candidates", lambda c: c["value"].rlike("[0-9]")) & (F.size("known") == 0)).select("doc_id")
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_documents)
    words = docs.join(F.broadcast(chosen), "doc_id", "left_semi").select(F.explode(F.regexp_extract_all("text", F.lit(ORDINARY), F.lit(0))).alias("token"))
    plain = words.union(spark.range(IDENTIFIER_WEIGHT).select(F.explode(F.array(*map(F.lit, IDENTIFIERS)))))
    return secret.select("token", F.lit(True).alias("random")).union(plain.select("token", F.lit(False).alias("random")))


def find_secrets(docs: DataFrame, samples: DataFrame | None = None) -> DataFrame:
    """One row per document: ``doc_id``, ``known`` spans and ``random`` spans, as arrays of structs.

    A span has ``start`` and ``end`` in characters (end exclusive), ``kind`` and ``value``.
    Random spans never overlap known ones, and numbers are never random. A null text counts as
    empty and has no spans. Repeated rows have the same spans. Other columns of ``docs`` are
    ignored; an empty table gives an empty result.
    """
    text = text_or_empty()
    narrow = docs.select("doc_id", known_secrets(text).alias("known"), occurrences(text, CANDIDATE).alias("candidates"))
    found = written(narrow, "secret-spans")
    model = randomness_model(default_samples(docs.select("doc_id", "text"), found) if samples is None else samples)

    def is_random(token: Column) -> Column:
        ratios = F.transform(_codes(token), lambda code: F.get(F.col("ratios"), code))
        return F.aggregate(ratios, F.lit(0.0), lambda a, b: a + b) / F.length(token) >= MIN_RATIO

    apart = lambda c: ~F.exists("known", lambda k: (k["start"] < c["end"]) & (c["start"] < k["end"]))
    # Without a letter it is a number, such as a point in time.
    judged = F.filter("candidates", lambda c: c["value"].rlike("[A-Za-z]") & is_random(c["value"]) & apart(c))
    return found.withColumn("ratios", model.scalar()).select("doc_id", "known", _of_kind(judged, 3, "random").alias("random"))


def mask_spans(text: Column, spans: Column) -> Column:
    """``text`` with every span, overlapping ones together, replaced by ``MASK``."""
    def step(seen: Column, span: Column) -> Column:
        between = F.when(span["start"] >= seen["at"], F.concat(text.substr(seen["at"] + 1, span["start"] - seen["at"]), F.lit(MASK))).otherwise("")
        return F.struct(F.greatest(seen["at"], span["end"]).alias("at"), F.concat(seen["out"], between).alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    return F.aggregate(F.array_sort(spans), start, step, lambda seen: F.concat(seen["out"], text.substr(seen["at"] + 1, F.length(text))))


def _written_spans(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts by kind, a digest of the known spans, and all spans."""
    known = F.col("known")
    count = lambda kind: F.size(F.filter(known, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return find_secrets(documents(spark, folder)).select(
        "doc_id",
        count("assign"),
        count("access"),
        count("hex"),
        F.sha2(_written_spans(known), 256).alias("base_sha256"),
        _written_spans(F.array_sort(F.concat(known, "random"))).alias("spans"),
    )
