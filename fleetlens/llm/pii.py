"""Personal data in texts: patterns propose spans, checksums confirm them, nearby words weigh them.

Everything is Spark's own functions.  A kind's pattern runs only over texts that hold a
character it can't do without.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters of context looked at on each side of a span, and the score from which an added kind counts.
CONTEXT, LEAST_SCORE = 40, 0.5


def digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def luhn(number: Column) -> Column:
    """Whether a string of digits passes the Luhn check: every second digit from the right counts double."""
    def add(total: Column, i: Column) -> Column:
        digit = F.substring(F.reverse(number), i, F.lit(1)).cast("int")
        return total + F.when(i % 2 == 1, digit).when(digit > 4, 2 * digit - 9).otherwise(2 * digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(number)), F.lit(0), add) % 10 == 0


def mod97(iban: Column) -> Column:
    """Whether an account number passes its check: with the head moved to the end and letters as
    numbers from 10, it leaves 1 when divided by 97."""
    turned = F.concat(F.substring(iban, F.lit(5), F.length(iban)), F.substring(iban, 1, 4))

    def add(rest: Column, i: Column) -> Column:
        code = F.ascii(F.substring(turned, i, F.lit(1)))
        return F.when(code >= 65, (rest * 100 + code - 55) % 97).otherwise((rest * 10 + code - 48) % 97)

    return F.aggregate(F.sequence(F.lit(1), F.length(turned)), F.lit(0), add) == 1


@dataclass(frozen=True)
class Kind:
    """One kind of personal data.

    ``pattern`` is a Java regular expression; matches are the leftmost ones that don't overlap.
    ``needs`` is a pattern that every text with a match also matches, and quick to look for.
    ``valid`` confirms a match.  A match scores ``score``, and 0.4 more near one of the
    ``context`` words; it counts from :data:`LEAST_SCORE` on.  The pattern has no capturing groups.
    """

    name: str
    pattern: str
    needs: str
    valid: Callable[[Column], Column]
    score: float = 1.0
    context: str = ""


#: A match can only start where a run of the class starts or the last match ended, which gives
#: the same matches as trying every place of a long run, in linear time.
_FROM = r"(?:\G|(?<![%s]))"
_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"

#: Kinds that are always reported, in the order of the result.
BASE = (
    Kind("email", _FROM % "A-Za-z0-9._%+-" + r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@", lambda m: F.lit(True)),
    Kind("ip", _FROM % "0-9" + r"[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", r"[0-9]\.[0-9]", lambda m: m.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$")),
    Kind("card", r"[0-9](?:[ -]?+[0-9])++", "[0-9][ -]?[0-9]",
         lambda m: F.when(F.length(digits(m)).between(13, 19), luhn(digits(m))).otherwise(False)),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", r"\+[0-9]", lambda m: F.length(digits(m)).between(9, 15)),
)

#: Countries by the length of their account numbers, so that a word or number after one isn't taken as its end.
_IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK|FI|FK|FO|GL|NL|SD", 19: "MK|SI", 20: "AT|BA|EE|KZ|LT|LU|MN|XK", 21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA", 23: "AE|GI|IL|IQ|OM|SO|TL", 24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    25: "AO|CV|GW|LY|MZ|PT|ST", 26: "DZ|IR|IS|TR", 27: "BI|CF|CG|CM|DJ|FR|GA|GQ|GR|IT|KM|MC|MG|MR|SM|TD",
    28: "AL|AZ|BF|BJ|BY|CI|CY|DO|GT|HN|HU|LB|MA|ML|NE|NI|PL|SN|SV|TG", 29: "BR|EG|PS|QA|UA", 30: "JO|KW|MU|YE",
    31: "MT|SC", 32: "LC", 33: "RU",
}
_IBAN = "|".join(f"(?:{codes})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}" for length, codes in _IBAN_LENGTHS.items())

#: Further kinds.  Those without a checksum need a word nearby that names them.
ADDED = (
    Kind("iban", f"(?<![A-Za-z0-9])(?:{_IBAN})(?![A-Za-z0-9])", "[A-Z][A-Z][0-9][0-9]",
         lambda m: mod97(F.replace(m, F.lit(" "), F.lit(""))), 0.6, "iban|account|konto|compte|cuenta"),
    Kind("ssn", r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])", "[0-9]-[0-9][0-9]-[0-9]",
         lambda m: F.lit(True), 0.3, "ssn|social security|tax"),
    Kind("secret", r"""(?i)(?<![a-z0-9])(?:password|passwd|token|secret|api[_-]?key) ?[=:] ?(?:"[^"\s]{8,}+"|'[^'\s]{8,}+'|[^"'\s]{8,}+)""",
         "[=:]", lambda m: F.lit(True), 0.6),
)


def find(text: Column, kind: Kind) -> Column:
    """The confirmed spans of one kind, in order: start, end (exclusive, in characters), kind and score.

    Splitting at the matches gives the texts between them, and their lengths the positions.
    Context is looked for on both sides.  Matches, and what has no letters between two of them, take
    up none of the context before a span, so a heading holds for a whole list of numbers.
    """
    matches = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    after = F.regexp_extract_all(text, F.lit(f"(?:{kind.pattern})(?=((?s:.{{0,{CONTEXT}}})))"), F.lit(1)) if kind.context else matches
    found = F.transform(
        F.arrays_zip(F.split(text, kind.pattern, -1).alias("gap"), matches.alias("match"), after.alias("after")),
        lambda x: F.struct(x["gap"].alias("gap"), x["match"].alias("match"), x["after"].alias("after")))
    begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("before"),
                     F.array().cast("array<struct<start:int,end:int,match:string,near:string>>").alias("spans"))

    def place(state: Column, x: Column) -> Column:
        start = state["at"] + F.length(x["gap"])
        end = start + F.length(x["match"])
        before, near = F.lit(""), F.lit("")
        if kind.context:
            before = F.when(x["gap"].rlike(r"\p{L}"), F.right(F.concat(state["before"], x["gap"]), F.lit(CONTEXT))).otherwise(state["before"])
            near = F.lower(F.concat_ws("\n", before, x["after"]))
        span = F.struct(start.alias("start"), end.alias("end"), x["match"].alias("match"), near.alias("near"))
        return F.struct(F.coalesce(end, start).alias("at"), before.alias("before"),
                        F.when(x["match"].isNull(), state["spans"]).otherwise(F.concat(state["spans"], F.array(span))).alias("spans"))

    def score(x: Column) -> Column:
        near = F.when(x["near"].rlike(kind.context), 0.4).otherwise(0.0) if kind.context else F.lit(0.0)
        return F.lit(kind.score) + near

    spans = F.filter(F.aggregate(found, begin, place)["spans"], lambda x: (score(x) >= LEAST_SCORE) & kind.valid(x["match"]))
    named = F.transform(spans, lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end"),
                                                  F.lit(kind.name).alias("kind"), score(x).alias("score")))
    none = F.array().cast("array<struct<start:int,end:int,kind:string,score:double>>")
    return F.when(text.rlike(kind.needs), named).otherwise(none)


def personal_data(docs: DataFrame, kinds: tuple[Kind, ...] = BASE + ADDED,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The spans of personal data in every text.

    Returns one row for each input row, repeated rows included: the id, and for each kind an
    array of its name with ``start``, ``end`` (exclusive), ``kind`` and ``score``, in order.
    Positions count characters from 0.  A null text counts as empty and has no spans; a null
    id stays null.  Other columns are left out, so their names never clash.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(F.col(id_col), *(find(text, kind).alias(kind.name) for kind in kinds))


def span_list(*spans: Column) -> Column:
    """Spans of one kind after another as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(F.concat(*spans), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def masked(text: Column, spans: Column) -> Column:
    """``text`` with a label such as ``<email>`` in place of every span.

    ``spans`` may overlap and come in any order; of overlapping ones, the first to start
    labels what both cover.
    """
    begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def cut(state: Column, s: Column) -> Column:
        label = F.concat(F.substring(text, state["at"] + 1, s["start"] - state["at"]), F.lit("<"), s["kind"], F.lit(">"))
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"),
                        F.when(s["start"] >= state["at"], F.concat(state["out"], label)).otherwise(state["out"]).alias("out"))

    return F.when(F.size(spans) == 0, text).otherwise(F.aggregate(
        F.array_sort(spans), begin, cut, lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text)))))


def mask_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with personal data in ``text_col`` replaced by labels such as ``<email>``.

    Rows and columns stay as they are otherwise; a null text stays null.
    """
    text = F.col(text_col)
    spans = F.concat(*(find(text, kind) for kind in BASE + ADDED))
    row = docs.select(F.struct("*").alias("row"), text.alias("text"), spans.alias("spans"))
    return row.select(*(masked(F.col("text"), F.col("spans")).alias(c) if c == text_col else F.col("row")[c].alias(c)
                        for c in docs.columns))
