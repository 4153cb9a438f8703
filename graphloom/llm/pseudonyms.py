"""Format-preserving pseudonyms for personal data in texts.

Numbers and dates that pass their format's own check are replaced by others of the same
format: a card number by a valid card number, a date by a date.  A keyed Feistel network
permutes the values of each format, so equal values get equal pseudonyms in all documents
and different ones never collide.  E-mail names, keys and passwords are permuted in the
same way, letter by letter within their kind.  Only the key's holder can undo it.

The key comes from a table of one row that the plan only names, so neither plans nor event
logs show it.
"""

from __future__ import annotations

import logging
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.sources.tables import read_table

log = logging.getLogger(__name__)

KEY_SETTING = "spark.graphloom.pseudonym.secret"  # Spark hides settings with "secret" in their names
ROUNDS = 8
EPOCH, DAYS = "1900-01-01", 65536  # dates up to 5 June 2079 are permuted among themselves

EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63})+"
ADDRESS = r"(?<![\d.])\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}(?![\d]|\.\d)"
DATE = r"(?<!\d)(?:(?:19|20)\d\d-\d\d-\d\d|\d\d[/.]\d\d[/.](?:19|20)\d\d)(?!\d)"
SOCIAL = r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])"
VALID_SOCIAL = r"^(?!000|666|9)\d{3}-(?!00)\d{2}-(?!0000)\d{4}$"
PHONE = r"(?<![\d+])(?:\+?\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)"
CARD = r"(?<!\d)\d(?:[ -]?\d){12,18}(?!\d)"
HEX_KEY = r"[0-9a-f]{32,64}|[0-9A-F]{32,64}"
SECRET = rf"(?<![A-Za-z0-9])(?:AKIA[0-9A-Z]{{16}}|{HEX_KEY})(?![A-Za-z0-9])"
PASSWORD = r"(?:password|PASSWORD)=[^\s\"']++"  # comes first, as a password can hold what looks like an address
PATTERN = "|".join((PASSWORD, EMAIL, ADDRESS, DATE, SOCIAL, PHONE, CARD, SECRET))


def _digest(key: Column, step: Column, value: Column) -> Column:
    return F.sha2(F.concat_ws("|", key, step.cast("string"), value), 256)


def _byte(digest: Column, i: Column) -> Column:
    return F.conv(F.substr(digest, 2 * (i % 32) + 1, F.lit(2)), 16, 10).cast("int")


def permute_text(value: Column, key: Column, letters: int = 26) -> Column:
    """Another string with digits, small and capital letters in the same places.

    Letters stay among the first ``letters`` of the alphabet.
    """

    def shifted(part: Column, digest: Column) -> Column:
        def one(c: Column, i: Column) -> Column:
            code, by = F.ascii(c), _byte(digest, i)
            move = lambda first, size: F.char(F.lit(first) + (code - first + by) % size)
            return F.when(c.rlike("[0-9]"), move(48, 10)).when(c.rlike("[a-z]"), move(97, letters)).when(c.rlike("[A-Z]"), move(65, letters)).otherwise(c)

        return F.array_join(F.transform(F.split(part, ""), one), "")

    half = F.ceil(F.length(value) / 2).cast("int")
    start = F.struct(F.substr(value, F.lit(1), half).alias("a"), F.substr(value, half + 1).alias("b"))
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(ROUNDS)),
        start,
        lambda s, i: F.struct(s["b"].alias("a"), shifted(s["a"], _digest(key, i, s["b"])).alias("b")),
        lambda s: F.concat(s["a"], s["b"]),
    )


def permute_number(value: Column, half: int, key: Column) -> Column:
    """Another whole number below ``half`` squared."""
    start = F.struct(F.floor(value / half).cast("long").alias("a"), (value % half).cast("long").alias("b"))

    def step(s: Column, i: Column) -> Column:
        by = F.conv(F.substr(_digest(key, i, s["b"].cast("string")), F.lit(1), F.lit(8)), 16, 10).cast("long")
        return F.struct(s["b"].alias("a"), ((s["a"] + by) % half).alias("b"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, step, lambda s: s["a"] * half + s["b"])


def luhn_sum(digits: Column) -> Column:
    """The card checksum of a string of digits; a valid number has a multiple of 10."""
    double = lambda c, i: c.cast("int") * (i % 2 + 1) - F.when((i % 2 == 1) & (c.cast("int") > 4), 9).otherwise(0)
    return F.aggregate(F.transform(F.split(F.reverse(digits), ""), double), F.lit(0), lambda total, x: total + x.cast("int"))


def permute_social(number: Column, key: Column) -> Column:
    """Another valid social security number: permuted until it is one, which takes one step mostly."""
    again = lambda n: permute_text(n, key)
    return F.aggregate(F.sequence(F.lit(1), F.lit(9)), again(number), lambda n, _: F.when(n.rlike(VALID_SOCIAL), n).otherwise(again(n)))


def _refill(form: Column, digits: Column) -> Column:
    """``form`` with its digits replaced by ``digits`` one by one."""
    start = F.struct(F.lit("").alias("out"), F.lit(1).alias("next"))

    def put(s: Column, c: Column) -> Column:
        digit = c.rlike("[0-9]")
        out = F.concat(s["out"], F.when(digit, F.substr(digits, s["next"], F.lit(1))).otherwise(c))
        return F.struct(out.alias("out"), (s["next"] + digit.cast("int")).alias("next"))

    return F.aggregate(F.split(form, ""), start, put, lambda s: s["out"])


def pseudonym(found: Column, key: Column) -> Column:
    """What stands for a piece of text that :data:`PATTERN` found; as it was if it fails its check."""
    digits = F.regexp_replace(found, r"\D", "")
    payload = permute_text(F.substr(digits, F.lit(1), F.length(digits) - 1), key)
    check = (10 - luhn_sum(F.concat(payload, F.lit("0"))) % 10) % 10
    card = _refill(found, F.concat(payload, check.cast("string")))
    local = F.substr(digits, F.greatest(F.length(digits) - 9, F.lit(1)))
    phone = _refill(found, F.concat(F.substr(digits, F.lit(1), F.length(digits) - F.length(local)), permute_text(local, key)))

    octets = F.transform(F.split(found, r"\."), lambda x: x.try_cast("long"))
    address = permute_number(F.aggregate(octets, F.lit(0).cast("long"), lambda n, x: n * 256 + x), 65536, key)
    dotted = F.array_join(F.transform(F.array(*[F.lit(1 << s).cast("long") for s in (24, 16, 8, 0)]), lambda b: (F.floor(address / b) % 256).cast("string")), ".")

    result = found
    for form, shape in reversed((("yyyy-MM-dd", r"^\d{4}-\d\d-\d\d$"), ("dd/MM/yyyy", r"^\d\d/\d\d/\d{4}$"), ("MM/dd/yyyy", r"^\d\d/\d\d/\d{4}$"), ("dd.MM.yyyy", r"^\d\d\.\d\d\.\d{4}$"))):
        day = F.datediff(F.try_to_timestamp(found, F.lit(form)).cast("date"), F.lit(EPOCH).cast("date"))
        other = F.date_format(F.date_add(F.lit(EPOCH).cast("date"), permute_number(day.cast("long"), 256, key).cast("int")), form)
        result = F.when(found.rlike(shape) & day.between(0, DAYS - 1), other).otherwise(result)
    return (
        F.when(found.rlike(f"^{PASSWORD}"), F.concat(F.substr(found, F.lit(1), F.lit(9)), permute_text(F.substr(found, F.lit(10)), key)))
        .when(found.contains("@"), F.concat(permute_text(F.substring_index(found, "@", 1), key), F.lit("@"), F.substring_index(found, "@", -1)))
        .when(found.rlike(r"^\d+(\.\d+){3}$"), F.when(F.forall(octets, lambda x: x < 256), dotted).otherwise(found))
        .when(found.rlike(r"^AKIA[0-9A-Z]{16}$"), F.concat(F.lit("AKIA"), permute_text(F.substr(found, F.lit(5)), key)))
        .when(found.rlike(f"^(?:{HEX_KEY})$"), permute_text(found, key, letters=6))
        .when(found.rlike(f"^(?:{SOCIAL})$"), F.when(found.rlike(VALID_SOCIAL), permute_social(found, key)).otherwise(found))
        .when(found.rlike(f"^(?:{PHONE})$"), phone)
        .when(found.rlike(f"^(?:{CARD})$"), F.when(luhn_sum(digits) % 10 == 0, card).otherwise(found))
        .when(found.rlike(f"^(?:{DATE})$"), result)
        .otherwise(permute_text(found, key))
    )


def pseudonymised(text: Column, key: Column) -> Column:
    """``text`` with pseudonyms in place of personal data; NULL stays NULL."""
    found = F.transform(F.regexp_extract_all(text, F.lit(PATTERN), F.lit(0)), lambda m: pseudonym(m, key))
    between = F.split(text, PATTERN, -1)
    whole = F.array_join(F.zip_with(between, F.concat(found, F.array(F.lit(""))), lambda a, b: F.concat(a, b)), "")
    return F.when(text.rlike("[0-9@]|password=|PASSWORD="), whole).otherwise(text)


def pseudonym_key(spark: SparkSession) -> str:
    """The session's key; without one, a new key, which links values within one call only."""
    key = spark.conf.get(KEY_SETTING, None)
    if not key:
        log.warning("%s is not set, so these pseudonyms won't match those of other runs", KEY_SETTING)
    return key or secrets.token_hex(16)


def pseudonymise(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """``docs`` with pseudonyms in its text column; all other columns stay as they are."""
    hidden = docs.sparkSession.createDataFrame([(key,)], "key string").scalar()
    name = "_key" + "_" * max(map(len, docs.columns))  # longer than any column's name
    return docs.withColumn(name, hidden).withColumn(text, pseudonymised(F.col(text), F.col(name))).drop(name)


def document_pseudonyms(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text with pseudonyms for personal data."""
    return pseudonymise(read_table(spark, folder, "documents").select("doc_id", "text"), pseudonym_key(spark))
