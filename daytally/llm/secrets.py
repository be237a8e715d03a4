"""Secret scan: known shapes of credentials, and strings that look random.

Known shapes are found by pattern. Any other long token is put through a
battery of randomness tests for the encoding it seems to use. The question is
turned around so that errors can be controlled: the null hypothesis says that
the token is an ordinary name or path, whose characters repeat more than chance
would have it. The longer a token is, the better the test can tell the two
apart, so short tokens need to look much more even than long ones. Over the
tokens of a document the Benjamini-Hochberg rule then bounds the share of false
alarms.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daytally.llm.text import bound, whole

# Kinds of known shapes, in the order in which spans of one start are listed.
ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
MIN_ASSIGNED = 12

SPANS = "array<struct<start:int,end:int,match:string>>"
GROUP = 128

TOKEN = r"[A-Za-z0-9+/_=-]{20,}"
# Tokens without digits are tested if capitals follow small letters, or if they are long: short words of one case look too
# much like random letters.
LETTERS = r"[a-z].*[A-Z]|^(?:[a-z]{32,}|[A-Z]{32,})$"
# Share of false alarms among the tokens reported for a document.
FALSE_DISCOVERY_RATE = 0.05
# A token must not fail the runs or the serial-correlation test at this level.
ORDER_TEST_LEVEL = 0.001

# Ordinary names keep their digits together: a digit stands next to a letter once in so many characters.
CHARACTERS_PER_CHANGE = 12
CHANGE = "(?<=[0-9])(?=[A-Za-z])|(?<=[A-Za-z])(?=[0-9])"

# Alphabets by inferred encoding, with how far an ordinary string of that alphabet exceeds the
# chi-squared value of a random one, per character (size * sum of squared frequencies - 1).
ENCODINGS = (
    ("hex", r"^(?:[0-9a-f]+|[0-9A-F]+)$", "0123456789abcdef", 1.0),
    ("base32", r"^[A-Z2-7]+=*$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", 1.3),
    ("base36", r"^(?:[0-9a-z]+|[0-9A-Z]+)$", "0123456789abcdefghijklmnopqrstuvwxyz", 1.2),
    ("base64", r"^.*$", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", 2.0),
)


def match_spans(text: Column, pattern: str, kind: str) -> Column:
    """Leftmost matches that don't overlap, as structs of start, end, kind and match.

    Positions count characters from 0 and the end is exclusive. The pieces
    between the matches give the distances, so a text is cut up only if it has
    a match.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.arrays_zip(found.alias("m"), F.split(text, pattern, -1).alias("gap"))

    def add(acc: Column, x: Column) -> Column:
        start = acc["at"] + F.length(x["gap"])
        end = start + F.coalesce(F.length(x["m"]), F.lit(0))
        span = F.struct(start.alias("start"), end.alias("end"), x["m"].alias("match"))
        return F.struct(end.alias("at"), F.when(x["m"].isNull(), acc["out"]).otherwise(F.array_append(acc["out"], span)).alias("out"))

    # Appending copies an array, so spans are gathered in short groups first.
    def add_group(acc: Column, group: Column) -> Column:
        begin = F.struct(acc["at"].alias("at"), F.array().cast(SPANS).alias("out"))
        done = F.aggregate(group, begin, add)
        return bound(done, lambda d: F.struct(d["at"].alias("at"), F.array_append(acc["out"], d["out"]).alias("out")))

    last = lambda all_: F.floor(F.size(all_) / GROUP).cast("int")
    groups = bound(pairs, lambda all_: F.transform(F.sequence(F.lit(0), last(all_)), lambda i: F.slice(all_, i * GROUP + 1, GROUP)))
    begin = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPANS}>").alias("out"))
    spans = F.aggregate(groups, begin, add_group, lambda acc: F.flatten(acc["out"]))
    named = F.transform(spans, lambda s: F.struct(s["start"], s["end"], F.lit(kind).alias("kind"), s["match"]))
    empty = F.array().cast("array<struct<start:int,end:int,kind:string,match:string>>")
    return F.when(text.rlike(pattern), named).otherwise(empty)


def _upper_tail(z: Column) -> Column:
    """P(Z > z) of the normal distribution, by a logistic curve within 0.0002."""
    return 1 / (1 + F.exp(F.least(F.greatest(z * 1.5976 + F.pow(z, F.lit(3.0)) * 0.070566, F.lit(-500.0)), F.lit(500.0))))


def ordinary_probability(token: Column, alphabet: str, excess: float) -> Column:
    """How likely an ordinary string would look as even as this token; 1 if its order isn't random.

    - Chi-squared: squared character counts against a uniform alphabet, compared
      with what an ordinary string of the same length would reach.
    - Changes between digits and letters, compared in the same way, if the token
      has digits. Both comparisons count equally (Stouffer's method).
    - Runs: changes between the lower and the upper half of the alphabet.
    - Serial correlation: each character's place in the alphabet against the next one's.
    """
    size = float(len(alphabet))
    half = len(alphabet) // 2
    # Hex and base36 may be written in capitals.
    case = (lambda c: F.lower(c)) if alphabet == alphabet.lower() else (lambda c: c)
    chars = F.filter(F.split(case(token), ""), lambda c: c != "")
    values = F.transform(chars, lambda c: F.greatest(F.instr(F.lit(alphabet), c) - 1, F.lit(0)).cast("double"))
    n = F.length(token).cast("double")

    def tests(v: Column) -> Column:
        total = lambda a: F.aggregate(a, F.lit(0.0), lambda s, x: s + x)
        squares = total(F.transform(F.array_distinct(v), lambda x: F.pow(F.size(F.filter(v, lambda y: y == x)).cast("double"), F.lit(2.0))))
        chi = squares * size / n - n
        df = size - 1
        evenness = (df + n * excess - chi) / F.sqrt((df + n * excess * 2) * 2)
        usual = n / CHARACTERS_PER_CHANGE
        mixture = (F.regexp_count(token, F.lit(CHANGE)) - usual) / F.sqrt(usual)
        low = _upper_tail(F.when(token.rlike("[0-9]"), (evenness + mixture) / 2**0.5).otherwise(evenness))
        bits = F.transform(v, lambda x: F.when(x >= half, 1.0).otherwise(0.0))
        ones = total(bits)
        expected = ones * (n - ones) * 2 / n
        runs = total(F.transform(bits, lambda b, i: F.when(F.coalesce(F.get(bits, i - 1) != b, F.lit(True)), 1.0).otherwise(0.0)))
        spread = F.sqrt(F.greatest(expected * (expected - 1) / (n - 1), F.lit(1e-9)))
        runs_p = _upper_tail(F.abs((runs - 1 - expected) / spread)) * 2
        mean = total(v) / n
        around = F.greatest(total(F.transform(v, lambda x: F.pow(x - mean, F.lit(2.0)))), F.lit(1e-9))
        along = total(F.transform(v, lambda x, i: F.coalesce((x - mean) * (F.get(v, i + 1) - mean), F.lit(0.0))))
        serial_p = _upper_tail(F.abs(along / around * F.sqrt(n))) * 2
        return F.when((runs_p < ORDER_TEST_LEVEL) | (serial_p < ORDER_TEST_LEVEL), 1.0).otherwise(low)

    return bound(values, tests)


def random_spans(text: Column) -> Column:
    """Spans of tokens that look random, by the tests above and false-discovery control."""
    tokens = match_spans(text, TOKEN, "random")
    has_digit = lambda s: s["match"].rlike("[0-9]")
    tested = F.filter(tokens, lambda s: F.when(has_digit(s), s["match"].rlike("[A-Za-z]")).otherwise(s["match"].rlike(LETTERS)))

    def scored(s: Column) -> Column:
        p = F.lit(None).cast("double")
        for _, shape, alphabet, excess in reversed(ENCODINGS):
            p = F.when(s["match"].rlike(shape), ordinary_probability(s["match"], alphabet, excess)).otherwise(p)
        return F.struct(s["start"], s["end"], s["kind"], s["match"], p.alias("p"))

    def discovered(all_: Column) -> Column:
        m = F.size(all_)
        ranked = F.transform(F.array_sort(F.transform(all_, lambda s: s["p"])), lambda p, i: F.when(p <= (i + 1) * FALSE_DISCOVERY_RATE / m, p))
        limit = F.coalesce(F.array_max(ranked), F.lit(-1.0))
        return bound(limit, lambda most: F.filter(all_, lambda s: s["p"] <= most))

    # Names without digits are common, so they are a family of their own: they must not raise the bar for other tokens.
    families = lambda all_: F.concat(
        bound(F.filter(all_, has_digit), discovered), bound(F.filter(all_, lambda s: ~has_digit(s)), discovered)
    )
    found = F.array_sort(bound(F.transform(tested, scored), families))
    plain = F.transform(found, lambda s: F.struct(s["start"], s["end"], s["kind"], s["match"]))
    return F.when(text.rlike(TOKEN), plain).otherwise(F.array().cast("array<struct<start:int,end:int,kind:string,match:string>>"))


def find_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``known_secrets`` and ``random_secrets`` to every document.

    Both are arrays of structs: start, end (exclusive, in characters), kind
    (``assign``, ``access``, ``hex`` or ``random``) and match. A span may lie
    inside another of a different kind. Columns of those names are replaced. A
    NULL or empty text has no spans. Every row is judged alone, so repeated
    rows get equal results and an empty table gives an empty result.
    """
    body = whole(F.col(text))
    assigned = F.filter(
        match_spans(body, ASSIGN, "assign"), lambda s: F.length(F.regexp_extract(s["match"], ASSIGN, 2)) >= MIN_ASSIGNED
    )
    known = F.concat(assigned, match_spans(body, ACCESS, "access"), match_spans(body, HEX, "hex"))
    return docs.withColumn("known_secrets", known).withColumn("random_secrets", random_spans(body))


def listed(spans: Column) -> Column:
    """``kind:start:end`` of each span by start, then kind (known shapes as listed above, random last)."""
    order = F.create_map(F.lit("assign"), F.lit(0), F.lit("access"), F.lit(1), F.lit("hex"), F.lit(2), F.lit("random"), F.lit(3))
    keyed = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], order[s["kind"]].alias("k"), s["end"], s["kind"])))
    return F.array_join(F.transform(keyed, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def masked(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """The text with each span replaced by a mark; overlapping spans become one."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["end"])))
    begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def cut(acc: Column, s: Column) -> Column:
        before = F.substring(text, acc["at"] + 1, F.greatest(s["start"] - acc["at"], F.lit(0)))
        added = F.when(s["end"] <= acc["at"], acc["out"]).when(
            s["start"] < acc["at"], acc["out"]
        ).otherwise(F.concat(acc["out"], before, F.lit(mark)))
        return F.struct(F.greatest(acc["at"], s["end"]).alias("at"), added.alias("out"))

    return F.aggregate(ordered, begin, cut, lambda acc: F.concat(acc["out"], F.substring(text, acc["at"] + 1, F.length(text))))
