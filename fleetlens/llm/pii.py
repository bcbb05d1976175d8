"""Personal data in texts: proposed by patterns, confirmed by checksums, scored by context.

Everything is a column expression, so a scan is one narrow stage without Python.

A pattern proposes spans; a check confirms them (octets of an address, the Luhn
sum of a card number, the mod-97 rest of an IBAN). Kinds whose pattern says little
by itself (a US social security number is only nine digits) start from a low score
and count only where words such as "ssn" stand nearby.

Spans are ``kind, start, end, score`` with positions in code points, end exclusive,
ordered by kind and start. A null text counts as empty and has none. Rows are
independent, so repeated rows give repeated results.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

#: Code points on either side of a span in which context words are looked for.
CONTEXT = 40
#: Spans below this score are not reported.
MIN_SCORE = 0.5

# Possessive quantifiers keep matching linear in the text's length; the look-behind
# keeps a failed run of letters from being tried again from each of its characters.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9]){15,}+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
IBAN = r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])"
SSN = r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"

OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{1,2})"


def _digits(span: Column) -> Column:
    return F.regexp_replace(span, "[^0-9]", "")


def _octets(span: Column) -> Column:
    return span.rlike(rf"^{OCTET}(?:\.{OCTET}){{3}}$")


def luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check; every second digit from the right counts double."""
    total = F.aggregate(
        F.sequence(F.lit(1), F.length(digits)),
        F.lit(0),
        lambda acc, i: acc
        + F.when((F.length(digits) - i) % 2 == 0, F.substr(digits, i, F.lit(1)).cast("int")).otherwise(
            F.substr(digits, i, F.lit(1)).cast("int") * 2
            - F.when(F.substr(digits, i, F.lit(1)) >= "5", 9).otherwise(0)
        ),
    )
    return total % 10 == 0


def mod97(iban: Column) -> Column:
    """Whether an IBAN leaves rest 1: country and check digits go last, letters count 10 to 35."""
    plain = F.replace(iban, F.lit(" "))
    turned = F.concat(F.substr(plain, F.lit(5)), F.left(plain, F.lit(4)))
    rest = F.aggregate(
        F.sequence(F.lit(1), F.length(turned)),
        F.lit(0),
        lambda acc, i: F.when(
            F.substr(turned, i, F.lit(1)) >= "A", acc * 100 + F.ascii(F.substr(turned, i, F.lit(1))) - 55
        ).otherwise(acc * 10 + F.ascii(F.substr(turned, i, F.lit(1))) - 48)
        % 97,
    )
    return rest % 97 == 1


def _card(span: Column) -> Column:
    digits = _digits(span)
    return F.when(F.length(digits) <= 19, luhn(digits)).otherwise(False)


@dataclass(frozen=True)
class Kind:
    """A pattern, a cheap condition that each text with a match meets, and what confirms and scores a match."""

    name: str
    pattern: str
    needs: str
    check: object = None
    score: float = 0.9
    #: Lower-case words that raise the score by ``gain`` when they stand near the span.
    words: str = ""
    gain: float = 0.0


KINDS = (
    Kind("email", EMAIL, "@"),
    Kind("ip", IP, r"[0-9]\.[0-9]", _octets, 0.7, "address|server|host|login|ip", 0.2),
    Kind("card", CARD, "[0-9]{2}|[0-9][ -][0-9]", _card, 0.7, "card|visa|karte|carte|tarjeta|credit", 0.25),
    Kind("phone", PHONE, r"\+[0-9]", lambda s: F.length(_digits(s)).between(8, 15), 0.6, "phone|call|tel|fax|mobil", 0.3),
    Kind("iban", IBAN, "[A-Z]{2}[0-9]{2}", mod97, 0.8, "iban|account|konto|compte|cuenta|bank", 0.15),
    Kind("ssn", SSN, "[0-9]-[0-9]{2}-[0-9]", None, 0.3, r"\bssn\b|social security", 0.5),
)


def spans_of(text: Column, kind: Kind) -> Column:
    """Spans of one kind: what lies between the matches gives their positions."""
    between = F.transform(F.split(text, kind.pattern, -1), F.length)
    found = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    last = F.aggregate(
        F.arrays_zip(found.alias("found"), between.alias("gap")),
        F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,span:string>>").alias("spans")),
        lambda acc, x: F.when(x["found"].isNull(), acc).otherwise(
            F.struct(
                (acc["at"] + x["gap"] + F.length(x["found"])).alias("at"),
                F.concat(
                    acc["spans"],
                    F.array(F.struct((acc["at"] + x["gap"]).alias("start"), x["found"].alias("span"))),
                ).alias("spans"),
            )
        ),
    )
    good = last["spans"] if kind.check is None else F.filter(last["spans"], lambda s: kind.check(s["span"]))

    def scored(s: Column) -> Column:
        score = F.lit(kind.score)
        if kind.words:
            before = F.greatest(s["start"] - CONTEXT, F.lit(0))
            near = F.substr(text, before + 1, s["start"] - before + F.length(s["span"]) + CONTEXT)
            score = score + F.when(F.lower(near).rlike(kind.words), kind.gain).otherwise(0.0)
        return F.struct(
            F.lit(kind.name).alias("kind"),
            s["start"].alias("start"),
            (s["start"] + F.length(s["span"])).alias("end"),
            score.alias("score"),
        )

    spans = F.filter(F.transform(good, scored), lambda s: s["score"] >= MIN_SCORE)
    none = F.array().cast("array<struct<kind:string,start:int,end:int,score:double>>")
    has = F.contains(text, F.lit(kind.needs)) if kind.needs == "@" else text.rlike(kind.needs)
    return F.when(has, spans).otherwise(none)


def all_spans(text: Column) -> Column:
    """Spans of all kinds in a text that is not null."""
    return F.concat(*(spans_of(text, kind) for kind in KINDS))


def find_personal_data(texts: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each row's id, its text (null: empty) and ``spans``; other columns are left out."""
    rows = texts.select(texts[id_column], F.coalesce(texts[text_column], F.lit("")).alias("text"))
    return rows.withColumn("spans", all_spans(F.col("text")))


def joined(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redacted(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind, as in ``<EMAIL>``; of overlapping spans the first names all."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["end"], s["kind"])))
    last = F.aggregate(
        ordered,
        F.struct(F.lit(0).alias("at"), F.lit("").alias("out")),
        lambda acc, s: F.when(
            s["start"] >= acc["at"],
            F.struct(
                s["end"].alias("at"),
                F.concat(
                    acc["out"],
                    F.substr(text, acc["at"] + 1, s["start"] - acc["at"]),
                    F.lit("<"),
                    F.upper(s["kind"]),
                    F.lit(">"),
                ).alias("out"),
            ),
        ).otherwise(F.struct(F.greatest(acc["at"], s["end"]).alias("at"), acc["out"].alias("out"))),
    )
    return F.when(F.size(spans) == 0, text).otherwise(F.concat(last["out"], F.substr(text, last["at"] + 1)))
