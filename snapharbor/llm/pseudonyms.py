"""Replacing personal numbers, dates and addresses in texts by pseudonyms of the same format.

Each value is permuted by a keyed Feistel network inside its own format: digits stay digits, a valid
card number stays valid, an address stays an address. The network is one to one, so with one key
equal values get equal pseudonyms in every document and different values different ones, and records
stay linked without anyone keeping a table of replacements.

Replaced are e-mail addresses (all but the registered domain), phone numbers (all but the country
code), IPv4 addresses, numbers of 13 to 19 digits (with their check digit; in groups, as on payment
cards, only if the check digit is right), dates written 2015-03-28, 28.03.2015, 2015/03/28 or
03/28/2015 (a valid date stays in its century, others stay as they are) and hexadecimal secrets of 32
or more digits. Everything else in the text stays as it is.

Separators stay in place and only the digits are permuted, so all spellings of a number stay linked, as
do those of a date. A date with slashes is read month first, or day first if only that is valid; such a
date may get the pseudonym of another one that is read the other way round.

Null texts stay null, empty ones empty. Repeated rows are treated alike; other columns are passed on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapharbor.llm.tables import read

ROUNDS = 8
SECRET_SETTING = "spark.snapharbor.pseudonyms.secret"

EMAIL = r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)+"
PHONE = r"\+\d{1,3}[ .-]?\(?\d{2,4}\)?(?:[ .-]?\d{2,4}){2,3}(?!\d)"
# (743) 555-3824, 743-555-3824, 020 7946 0958, 0171/2345678, 01 23 45 67 89
NATIONAL = (r"(?<![\p{L}\d])(?:\(\d{2,5}\) ?\d{2,4}(?:[ .-]?\d{2,4}){1,3}|\d{3}[ .-]\d{3}[ .-]\d{4}"
            r"|0\d(?:[ .-]\d\d){4}|0\d{1,4}[ /-]\d{3,4}[ -]?\d{3,4})(?![\p{L}\d])")
# Groups as printed on cards, not begun by a year; then any other groups of four digits or more,
# as groups of three are mostly amounts.
PRINTED_CARD = (r"(?<![\p{L}\d])(?!(?:19|20)\d\d[ -])\d{4}[ -](?:\d{4}[ -]\d{4}[ -]\d{4}(?:[ -]\d{3}(?!\d))?"
                r"|\d{6}[ -]\d{4,5}|\d{3}[ -]\d{3}[ -]\d{3})(?![\p{L}\d])")
GROUPED_CARD = (r"(?<![\p{L}\d])(?<!\d[ -])(?=\d(?:[ -]?\d){12,18}(?![ -]?\d))\d{4,}"
                rf"(?:[ -](?!{PRINTED_CARD}|{NATIONAL})\d{{4,}})+(?![\p{{L}}\d]|[ -]\d)")
IPV4 = r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)\.){3}(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)(?!\.?\d)"
LONG_NUMBER = r"(?<![\p{L}\d])\d{13,19}(?![\p{L}\d])"
HEX_SECRET = r"(?<![\p{L}\d])(?=[a-fA-F]*\d)(?:[0-9a-f]{32,}+|[0-9A-F]{32,}+)(?![\p{L}\d])"
DATE = r"(?<![\d.-])(?:\d{4}-\d\d-\d\d|\d\d\.\d\d\.\d{4})(?![\d-]|\.\d)"
SLASHED_DATE = r"(?<![\d./-])(?:\d{1,2}/\d{1,2}/\d{4}|\d{4}/\d\d/\d\d)(?![\d/-]|\.\d)"
PERSONAL = (f"(?=[+(0-9a-fA-F])(?:{PHONE}|{IPV4}|{LONG_NUMBER}|{HEX_SECRET}|{DATE}|{SLASHED_DATE}|{PRINTED_CARD}|{NATIONAL}"
            f"|{GROUPED_CARD})|{EMAIL}")
COUNTRY_CODE = r"^\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{1,3})"

DIGITS, LOWER = "0123456789", "abcdefghijklmnopqrstuvwxyz"
ALPHABETS = [DIGITS, LOWER, LOWER.upper(), "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþßÿ"]
HEX_ALPHABETS = ["0123456789abcdef", "0123456789ABCDEF"]


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` worked out once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _hash(secret: str, turn: Column, text: Column) -> Column:
    return F.sha2(F.concat(F.lit(secret + "|"), turn.cast("string"), F.lit("|"), text), 512)


def _digits_of(hashed: Column, start, length: int) -> Column:
    return F.conv(F.substring(hashed, start, F.lit(length)), 16, 10).cast("bigint")


def permute_pair(left: Column, right: Column, sizes: tuple, secret: str) -> Column:
    """A keyed permutation of all pairs below ``sizes``: the halves take turns in moving on by an
    amount that the other half decides."""
    def turn(pair, n):
        by = lambda half: _digits_of(_hash(secret, n, half.cast("string")), F.lit(1), 14)
        return F.when(n % 2 == 0, F.struct(((pair["l"] + by(pair["r"])) % sizes[0]).alias("l"), pair["r"].alias("r"))) \
            .otherwise(F.struct(pair["l"].alias("l"), ((pair["r"] + by(pair["l"])) % sizes[1]).alias("r")))
    start = F.struct(left.cast("bigint").alias("l"), right.cast("bigint").alias("r"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, turn)


def permute_text(value: Column, secret: str, alphabets=tuple(ALPHABETS)) -> Column:
    """A keyed permutation of all texts of one format: every character stays in its alphabet, and
    characters of none of them stay as they are."""
    def moved(half, other, n):
        def move(hashed):
            def one(c, i):
                by = _digits_of(hashed, (i % 32) * 4 + 1, 4)
                out = c
                for letters in alphabets:
                    at = F.instr(F.lit(letters), c)
                    out = F.when(at > 0, F.substring(F.lit(letters), ((at - 1 + by) % len(letters) + 1).cast("int"),
                                                     F.lit(1))).otherwise(out)
                return out
            return F.transform(half, one)
        return _let(_hash(secret, n, F.array_join(other, "")), move)

    def turn(pair, n):
        return F.when(n % 2 == 0, F.struct(moved(pair["l"], pair["r"], n).alias("l"), pair["r"].alias("r"))) \
            .otherwise(F.struct(pair["l"].alias("l"), moved(pair["r"], pair["l"], n).alias("r")))

    def run(letters):
        half = F.floor(F.size(letters) / 2).cast("int")
        start = F.struct(F.slice(letters, F.lit(1), half).alias("l"),
                         F.slice(letters, half + 1, F.size(letters)).alias("r"))
        return _let(F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, turn),
                    lambda pair: F.array_join(F.concat(pair["l"], pair["r"]), ""))
    return _let(F.split(value, ""), run)


def check_digit(body: Column) -> Column:
    """The digit that makes ``body`` a valid number of the kind on payment cards."""
    def worth(c, i):
        twice = c.cast("int") * 2
        return F.when(i % 2 == 0, twice - F.when(twice > 9, 9).otherwise(0)).otherwise(c.cast("int"))
    digits = F.transform(F.split(F.reverse(body), ""), worth)
    return (10 - F.aggregate(digits, F.lit(0), lambda a, b: a + b) % 10) % 10


def _number(value: Column, secret: str) -> Column:
    """All digits but the last are permuted; the last is as far from the valid one as it was."""
    body, last = F.substring(value, F.lit(1), F.length(value) - 1), F.right(value, F.lit(1)).cast("int")
    return _let(permute_text(body, secret), lambda new: F.concat(
        new, ((check_digit(new) + last - check_digit(body) + 10) % 10).cast("string")))


def _respelled(value: Column, use) -> Column:
    """``value`` with its digits replaced by those that ``use`` makes of them, and all else in place."""
    def put(new):
        def step(done, c):
            digit = c.between("0", "9")
            return F.struct(F.concat(done["text"], F.when(digit, F.substring(new, done["next"], F.lit(1))).otherwise(c)).alias("text"),
                            (done["next"] + digit.cast("int")).alias("next"))
        start = F.struct(F.lit("").alias("text"), F.lit(1).alias("next"))
        return F.aggregate(F.split(value, ""), start, step, lambda done: done["text"])
    return _let(use(F.regexp_replace(value, "[^0-9]", "")), put)


def _card(value: Column, secret: str) -> Column:
    """A number in groups; three digits after a valid number of 16 are no part of it."""
    valid = lambda x: _let(F.regexp_replace(x, "[^0-9]", ""), lambda d: check_digit(
        F.substring(d, F.lit(1), F.length(d) - 1)) == F.right(d, F.lit(1)).cast("int"))
    first = F.regexp_extract(value, r"^(?:\d{4}[ -]){3}\d{4}|^.*", 0)

    def run(part):
        new = _respelled(part, lambda d: _number(d, secret))
        return F.concat(new, F.substring(value, F.length(part) + 1, F.length(value)))
    part = F.when(valid(first), first).when(valid(value), value)
    return F.coalesce(_let(part, run), value)


def _ipv4(value: Column, secret: str) -> Column:
    def run(parts):
        part = lambda i: F.get(parts, F.lit(i)).cast("bigint")
        return _let(permute_pair(part(0) * 256 + part(1), part(2) * 256 + part(3), (65536, 65536), secret),
                    lambda p: F.concat_ws(".", *[x.cast("bigint").cast("string") for half in (p["l"], p["r"])
                                                 for x in (F.floor(half / 256), half % 256)]))
    return _let(F.split(value, "[.]"), run)


def _date(value: Column, secret: str) -> Column:
    """A century has 75 x 487 days if its first year is a leap year, else 92 x 397."""
    spelled = [(r"^\d{4}-", "yyyy-MM-dd"), (r"[.]", "dd.MM.yyyy"), (r"^\d{4}/", "yyyy/MM/dd"),
               (r"^\d\d/\d\d/", "MM/dd/yyyy"), ("/", "M/d/yyyy"), (r"^\d\d/\d\d/", "dd/MM/yyyy"), ("/", "d/M/yyyy")]
    read = [F.when(value.rlike(like), F.try_to_date(value, form)) for like, form in spelled]
    day = F.coalesce(*read)

    def run(d):
        century = (F.floor(F.year(d) / 100) * 100).cast("int")
        first = F.make_date(century, F.lit(1), F.lit(1))

        def within(rows: int, columns: int) -> Column:
            n = F.date_diff(d, first)
            return _let(permute_pair(F.floor(n / columns), n % columns, (rows, columns), secret),
                        lambda p: F.date_add(first, (p["l"] * columns + p["r"]).cast("int")))
        new = F.when(century % 400 == 0, within(75, 487)).otherwise(within(92, 397))
        written = _let(new, lambda n: F.coalesce(*[F.when(x.isNotNull(), F.date_format(n, form))
                                                   for x, (_, form) in zip(read, spelled)]))
        return F.when(d.isNull() | (F.year(d) < 100), value).otherwise(written)
    return _let(day, run)


def pseudonym(value: Column, secret: str) -> Column:
    """The pseudonym of one value that ``PERSONAL`` matches as a whole."""
    kept_end = F.regexp_extract(value, r"[@.][^@.]+\.[^@.]+$", 0)
    code = F.regexp_extract(value, COUNTRY_CODE, 0)
    phone = lambda x: _respelled(x, lambda digits: permute_text(digits, secret))
    return (F.when(value.contains("@"), F.concat(
                permute_text(F.substring(value, F.lit(1), F.length(value) - F.length(kept_end)), secret), kept_end))
            .when(value.startswith("+"), F.concat(
                code, phone(F.substring(value, F.length(code) + 1, F.length(value)))))
            .when(value.rlike(r"^(?:\d{4}-\d\d-\d\d|\d\d\.\d\d\.\d{4}|\d+/\d+/\d+)$"), _date(value, secret))
            .when(value.rlike(r"^\d+\.\d+\.\d+\.\d+$"), _ipv4(value, secret))
            .when(value.rlike(f"^(?:{PRINTED_CARD}|{GROUPED_CARD})$"), _card(value, secret))
            .when(value.rlike("[^0-9a-fA-F]"), phone(value))
            .when(value.rlike(r"^\d{13,19}$"), _number(value, secret))
            .when(value.rlike("[a-f]"), permute_text(value, secret, HEX_ALPHABETS[:1]))
            .otherwise(permute_text(value, secret, HEX_ALPHABETS[1:])))


def pseudonymise(docs: DataFrame, secret: str, text_col: str = "text") -> DataFrame:
    """``docs`` with the personal values in ``text_col`` replaced, and ``n_personal``, their number."""
    # every value holds a digit or an @; texts with neither skip the long pattern
    likely = F.when(F.col(text_col).rlike("[0-9@]"), F.col(text_col))
    found = docs.withColumn("_found", F.regexp_extract_all(likely, F.lit(PERSONAL), F.lit(0)))
    between = F.split(F.col(text_col), PERSONAL, -1)
    new = F.array_join(F.flatten(F.zip_with(between, F.transform("_found", lambda v: pseudonym(v, secret)),
                                            lambda a, b: F.array(a, F.coalesce(b, F.lit(""))))), "")
    return found.withColumns({text_col: F.when(F.size("_found") > 0, new).otherwise(F.col(text_col)),
                              "n_personal": F.coalesce(F.size("_found"), F.lit(0))}).drop("_found")


def session_secret(spark: SparkSession) -> str:
    """The key in the session's ``SECRET_SETTING``; a trial run without one uses a known word."""
    return spark.conf.get(SECRET_SETTING, "trial")


def pseudonymised_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's whole text with its personal values replaced."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    return pseudonymise(docs, session_secret(spark))
