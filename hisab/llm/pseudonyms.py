"""Format-preserving pseudonyms for personal data in texts.

Validated numbers and dates are numbered within their format, and a keyed
Feistel network permutes those numbers: the result has the same format, equal
values get equal pseudonyms in every document, and two values never share one.
A Feistel round adds a keyed hash of one half to the other half, modulo that
half's size, which can be undone whatever the hash.  E-mail addresses and
secrets have no numbered format; keyed hashes of the same look replace them.

| Kind | What stays |
| --- | --- |
| payment card number (13 to 19 digits) | first digit, separators; the check digit is right again |
| North American telephone number | separators, first digit of area and exchange |
| other telephone number with + | separators, country code |
| social security number | dashes; the result is a valid number |
| IPv4 address | its form |
| international bank account number | country, letters, blanks; the check digits are right again |
| date (2024-05-31, 2024/05/31, 31.05.2024, 1.5.2024, 31/05/2024, 05/31/2024) | its form; a real day from 1800 to 2199 |
| e-mail address, hexadecimal secret of 32 to 64 digits, access key | its form |
"""

from __future__ import annotations

import secrets
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hisab.sources.tables import read_table

ROUNDS = 8
KEY_SETTING = "spark.hisab.pseudonym.key"
GROUPS_AT_ONCE = 256
FOUND, NEW = "hisab personal data", "hisab pseudonyms"  # names of columns on the way
FIRST_DAY, DAYS = "1800-01-01", (365, 400)

EMAIL = r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)++"
ACCOUNT = r"(?<!\w)[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)"
PREFIX = r"AKIA|gh[pousr]_"
SECRET = r"(?<![0-9A-Za-z])(?:[0-9a-f]{32,64}|[0-9A-F]{32,64}|AKIA[0-9A-Z]{16}|gh[pousr]_[0-9A-Za-z]{36})(?![0-9A-Za-z])"
DATE = r"(?<![\w./-])(?:\d{4}-\d\d-\d\d|\d{4}/\d\d/\d\d|\d\d?\.\d\d?\.\d{4}|\d\d/\d\d/\d{4})(?![/-]|(?![Tt]\d\d)\w)"
SOCIAL = r"(?<![\w-])\d{3}-\d\d-\d{4}(?![\w-])"
ADDRESS = r"(?<![\w.])(?<![Vv]ersion )\d{1,3}(?:\.\d{1,3}){3}(?!\w|\.\d)"
PHONE = (r"(?<![\w.-])(?:\+?1[ .-]?)?(?:(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|[2-9]\d\d[2-9]\d{6}(?!\.\d))(?![\w-])")
ABROAD = r"(?<![\w.+-])\+\d(?:[ ./()-]{0,2}\d){7,14}(?!\w)"
COUNTRY = r"^(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
# All digit groups in a row, up to one where another kind begins; the cards are looked for among them.
CARD = (r"(?<![\w.])(?=\d(?:[ -]?\d){12})\d++(?!\w)(?:(?:-| (?!" + "|".join((r"[A-Za-z0-9._%+-]{1,64}+@", DATE, SOCIAL, ADDRESS, PHONE))
        + r"))\d++(?!\w))*+")
PERSONAL = "|".join((EMAIL, ACCOUNT, SECRET, DATE, SOCIAL, ADDRESS, PHONE, ABROAD, CARD))


def number(text: Column) -> Column:
    return text.try_cast("long")


def keyed_hash(key: str, *parts: Column) -> Column:
    return F.sha2(F.concat_ws("/", F.lit(key), *[p.cast("string") for p in parts]), 256)


def permute(left: Column, right: Column, sizes: tuple[int | Column, int | Column], key: str, kind: str) -> Column:
    """The pair (left, right) permuted within ``sizes[0] * sizes[1]`` pairs, as a struct of two numbers."""
    def turn(pair: Column, i: Column) -> Column:
        first = i % 2 == 0
        mixed = F.conv(F.substring(keyed_hash(key, F.lit(kind), i, F.when(first, pair["r"]).otherwise(pair["l"])), 1, 14), 16, 10)
        return F.struct(F.when(first, (pair["l"] + number(mixed)) % sizes[0]).otherwise(pair["l"]).alias("l"),
                        F.when(first, pair["r"]).otherwise((pair["r"] + number(mixed)) % sizes[1]).alias("r"))

    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), F.struct(left.alias("l"), right.alias("r")), turn)


def with_value(value: Column, use) -> Column:
    """``use(value)`` with the value computed once."""
    return F.transform(F.array(value), use)[0]


def refill(shape: Column, digits: Column) -> Column:
    """``shape`` with its digits replaced in order by ``digits``."""
    start = F.struct(F.lit("").alias("out"), F.lit(1).alias("at"))

    def step(state: Column, char: Column) -> Column:
        is_digit = char.rlike("[0-9]")
        return F.struct(F.concat(state["out"], F.when(is_digit, F.substr(digits, state["at"], F.lit(1))).otherwise(char)).alias("out"),
                        (state["at"] + F.when(is_digit, 1).otherwise(0)).alias("at"))

    return F.aggregate(F.split(shape, ""), start, step, lambda state: state["out"])


def luhn_digit(body: Column) -> Column:
    """Check digit for a card number without its last digit."""
    def add(total: Column, pair: Column) -> Column:
        digit, i = pair["d"], pair["i"]
        doubled = F.when(i % 2 == 0, digit * 2).otherwise(digit)
        return total + F.when(doubled > 9, doubled - 9).otherwise(doubled)

    pairs = F.transform(F.split(F.reverse(body), ""), lambda c, i: F.struct(number(c).alias("d"), i.alias("i")))
    return (10 - F.aggregate(pairs, F.lit(0).cast("long"), add) % 10) % 10


def card_pseudonym(value: Column, key: str) -> Column:
    """The first digit stays, the 11 to 17 digits after it are permuted in two halves, the check digit follows.

    A number that no payment card can have (first digit, check digit) stays as it is.
    """
    digits = F.regexp_replace(value, "[^0-9]", "")

    def by_length(n: int) -> Column:
        left, right = (n - 2) // 2, n - 2 - (n - 2) // 2
        valid = luhn_digit(F.substring(digits, 1, n - 1)) == number(F.substring(digits, n, 1))
        permuted = permute(number(F.substring(digits, 2, left)), number(F.substring(digits, 2 + left, right)),
                           (10 ** left, 10 ** right), key, f"card{n}")
        body = with_value(permuted, lambda p: F.concat(
            F.substring(digits, 1, 1), F.lpad(p["l"].cast("string"), left, "0"), F.lpad(p["r"].cast("string"), right, "0")))
        new = with_value(body, lambda b: F.concat(b, luhn_digit(b).cast("string")))
        return F.when(valid & digits.rlike("^[2-6]"), refill(value, new)).otherwise(value)

    lengths = [(F.length(digits) == n, by_length(n)) for n in range(13, 20)]
    return reduce(lambda when, x: when.when(*x), lengths[1:], F.when(*lengths[0]))


def cards_pseudonym(value: Column, key: str) -> Column:
    """Digit groups with the cards among them replaced.

    If the groups are not one card as a whole, a card is a run of whole groups.
    Where valid runs overlap, those of 16 or 15 digits go first.
    """
    def run_at(plain: Column, i: Column) -> Column:
        """The best run of digit groups from the ``i``-th one on that is a card."""
        def ranked(n: Column) -> Column:
            digits = F.concat_ws("", F.slice(plain, i + 1, n))
            size = F.length(digits)
            valid = size.between(13, 19) & (luhn_digit(F.substr(digits, F.lit(1), size - 1)) == number(F.right(digits, F.lit(1))))
            return F.when(valid, F.struct(F.when(n == F.size(plain), 0).when(size.isin(15, 16), 1).otherwise(2).alias("rank"), (-n).alias("n")))

        first = F.get(plain, i)
        most = F.least(F.lit(19), F.size(plain) - i)
        return F.when((first >= "2") & (first < "7"), F.array_min(F.transform(F.sequence(F.lit(1), most), ranked)))

    def replaced(both: Column) -> Column:
        groups, runs = both["groups"], both["runs"]

        def step(state: Column, i: Column) -> Column:
            run = F.get(runs, i)
            n = -run["n"]
            better = F.exists(F.slice(runs, i + 2, n - 1), lambda r: F.coalesce(r["rank"] == 1, F.lit(False)))
            taken = run.isNotNull() & ((run["rank"] < 2) | ~better)
            return (F.when(i < state["next"], state)
                    .when(taken, F.struct(F.concat(state["out"], card_pseudonym(F.concat_ws("", F.slice(groups, i + 1, n)), key)).alias("out"),
                                          (i + n).alias("next")))
                    .otherwise(F.struct(F.concat(state["out"], F.get(groups, i)).alias("out"), state["next"].alias("next"))))

        def block(state: Column, first: Column) -> Column:
            """Each step copies what it adds to, so a long row of numbers is written block by block."""
            last = F.least(first + GROUPS_AT_ONCE, F.size(groups)) - 1
            return F.aggregate(F.sequence(first, last), F.struct(F.lit("").alias("out"), state["next"].alias("next")), step,
                               lambda own: F.struct(F.concat(state["out"], own["out"]).alias("out"), own["next"].alias("next")))

        return F.aggregate(F.sequence(F.lit(0), F.size(groups) - 1, F.lit(GROUPS_AT_ONCE)),
                           F.struct(F.lit("").alias("out"), F.lit(0).alias("next")), block, lambda state: state["out"])

    return with_value(F.regexp_extract_all(value, F.lit("[ -]?[0-9]+"), F.lit(0)), lambda groups: with_value(
        F.struct(groups.alias("groups"), with_value(
            F.transform(groups, lambda g: F.ltrim(g, F.lit(" -"))), lambda plain: F.transform(plain, lambda _, i: run_at(plain, i))).alias("runs")), replaced))


def phone_pseudonym(value: Column, key: str) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    last = F.right(digits, F.lit(10))
    part = lambda at, n: F.substring(last, at, n)
    new = with_value(permute(number(F.concat(part(2, 2), part(5, 2))), number(part(7, 4)), (10_000, 10_000), key, "phone"),
                     lambda p: with_value(F.lpad(p["l"].cast("string"), 4, "0"), lambda l: F.concat(
                         F.substr(digits, F.lit(1), F.length(digits) - 10), part(1, 1), F.substring(l, 1, 2), part(4, 1),
                         F.substring(l, 3, 2), F.lpad(p["r"].cast("string"), 4, "0"))))
    return refill(value, new)


def abroad_pseudonym(value: Column, key: str) -> Column:
    """The country code stays, the digits after it are permuted in two halves."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    code = F.regexp_extract(digits, COUNTRY, 0)
    rest = F.substr(digits, F.length(code) + 1)
    left = F.floor(F.length(rest) / 2).cast("int")
    right = F.length(rest) - left
    filled = lambda half, n: F.right(F.concat(F.lit("0" * 8), half.cast("string")), n)
    new = with_value(permute(number(F.left(rest, left)), number(F.right(rest, right)),
                             (F.pow(F.lit(10), left).cast("long"), F.pow(F.lit(10), right).cast("long")), key, "abroad"),
                     lambda p: F.concat(code, filled(p["l"], left), filled(p["r"], right)))
    return refill(value, new)


def remainder_97(text: Column) -> Column:
    """An account number's letters count as 10 to 35; the number that results, modulo 97."""
    def add(rest: Column, char: Column) -> Column:
        return F.when(char.rlike("[0-9]"), rest * 10 + number(char)).otherwise(rest * 100 + F.ascii(char) - 55) % 97

    return F.aggregate(F.split(text, ""), F.lit(0).cast("long"), add)


def account_pseudonym(value: Column, key: str) -> Column:
    """The digits after the check digits are permuted in two halves; a number with wrong check digits stays as it is."""
    compact = F.replace(value, F.lit(" "), F.lit(""))
    country, own = F.substring(compact, 1, 2), F.substring(compact, 5, 40)
    digits = F.regexp_replace(own, "[^0-9]", "")
    left = F.floor(F.length(digits) / 2).cast("int")
    right = F.length(digits) - left
    filled = lambda half, n: F.right(F.concat(F.lit("0" * 16), half.cast("string")), n)
    permuted = permute(F.coalesce(number(F.left(digits, left)), F.lit(0)), F.coalesce(number(F.right(digits, right)), F.lit(0)),
                       (F.pow(F.lit(10), left).cast("long"), F.pow(F.lit(10), right).cast("long")), key, "account")
    new = with_value(with_value(permuted, lambda p: F.concat(filled(p["l"], left), filled(p["r"], right))), lambda n: refill(
        value, F.concat(F.lpad((98 - remainder_97(F.concat(refill(own, n), country, F.lit("00")))).cast("string"), 2, "0"), n)))
    return F.when(remainder_97(F.concat(own, F.substring(compact, 1, 4))) == 1, new).otherwise(value)


def address_pseudonym(value: Column, key: str) -> Column:
    octets = F.transform(F.split(value, r"\."), number)
    new = with_value(permute(octets[0] * 256 + octets[1], octets[2] * 256 + octets[3], (65_536, 65_536), key, "ip"),
                     lambda p: F.concat_ws(".", *[x.cast("string") for x in (
                         F.floor(p["l"] / 256), p["l"] % 256, F.floor(p["r"] / 256), p["r"] % 256)]))
    return F.when(F.forall(octets, lambda o: o < 256), new).otherwise(value)


def social_pseudonym(value: Column, key: str) -> Column:
    """Areas 000, 666 and from 900, group 00 and serial 0000 are never issued; such numbers stay as they are."""
    area, group, serial = (number(F.substring(value, at, n)) for at, n in ((1, 3), (5, 2), (8, 4)))
    valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    rank = area - 1 - F.when(area > 666, 1).otherwise(0)

    def written(p: Column) -> Column:
        new_area = F.floor(p["l"] / 99) + 1
        return F.format_string("%03d-%02d-%04d", new_area + F.when(new_area >= 666, 1).otherwise(0), p["l"] % 99 + 1, p["r"] + 1)

    return F.when(valid, with_value(permute(rank * 99 + group - 1, serial - 1, (898 * 99, 9_999), key, "social"), written)).otherwise(value)


def date_pseudonym(value: Column, key: str) -> Column:
    """Days that do not exist and days outside the permuted range stay as they are.

    A date with slashes is read with the month first only if it is no date
    otherwise.  Its pseudonym is of that kind too, so that no other date gets it:
    the permutation is repeated until the day is above 12.
    """
    def day_after(since: Column) -> Column:
        return F.date_add(F.lit(FIRST_DAY).cast("date"), since.cast("int"))

    def turned(since: Column) -> Column:
        return with_value(permute(F.floor(since / DAYS[1]), (since % DAYS[1]).cast("long"), DAYS, key, "date"),
                          lambda p: p["l"] * DAYS[1] + p["r"])

    def moved(pattern: str, month_first: bool = False) -> Column:
        since = F.datediff(F.try_to_date(value, pattern), F.lit(FIRST_DAY).cast("date"))
        new = turned(since)
        if month_first:
            new = F.aggregate(F.sequence(F.lit(1), F.lit(64)), new, lambda n, _: F.when(F.day(day_after(n)) > 12, n).otherwise(turned(n)))
        return F.when(since.between(0, DAYS[0] * DAYS[1] - 1), F.date_format(day_after(new), pattern)).otherwise(value)

    return (F.when(value.contains("-"), moved("yyyy-MM-dd")).when(value.rlike("^[0-9]{4}/"), moved("yyyy/MM/dd"))
            .when(value.rlike(r"^\d\d\.\d\d\."), moved("dd.MM.yyyy")).when(value.contains("."), moved("d.M.yyyy"))
            .when(F.try_to_date(value, "dd/MM/yyyy").isNotNull(), moved("dd/MM/yyyy")).otherwise(moved("MM/dd/yyyy", month_first=True)))


def email_pseudonym(value: Column, key: str) -> Column:
    return with_value(keyed_hash(key, F.lit("mail"), F.lower(value)), lambda h: F.concat(
        F.substring(h, 1, 10), F.lit("@"), F.substring(h, 11, 10), F.lit(".example")))


def secret_pseudonym(value: Column, key: str) -> Column:
    prefix = F.regexp_extract(value, f"^(?:{PREFIX})?", 0)
    new = with_value(keyed_hash(key, F.lit("secret"), F.lower(value)), lambda h: F.concat(prefix, F.substr(h, F.lit(1), F.length(value) - F.length(prefix))))
    return F.when(value == F.upper(value), F.upper(new)).otherwise(new)


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one match of ``PERSONAL``."""
    whole = lambda pattern: value.rlike(f"^(?:{pattern})$")
    return (F.when(value.contains("@"), email_pseudonym(value, key))
            .when(whole(SECRET), secret_pseudonym(value, key))
            .when(value.rlike("^[A-Z]"), account_pseudonym(value, key))
            .when(whole(DATE), date_pseudonym(value, key))
            .when(whole(SOCIAL), social_pseudonym(value, key))
            .when(whole(ADDRESS), address_pseudonym(value, key))
            .when(whole(PHONE), phone_pseudonym(value, key))
            .when(value.startswith("+"), abroad_pseudonym(value, key))
            .otherwise(cards_pseudonym(value, key)))


def pseudonymise(documents: DataFrame, key: str) -> DataFrame:
    """``documents`` with personal data in ``text`` replaced, and ``n_replaced`` added.

    All other columns stay; an ``n_replaced`` of the input is replaced.  A null
    text stays null with 0 replacements, repeated rows stay repeated, and an
    empty table stays empty.
    """
    columns = [c for c in documents.columns if c != "n_replaced"]
    found = documents.select(*columns, F.regexp_extract_all("text", F.lit(PERSONAL), F.lit(0)).alias(FOUND))
    named = found.withColumn(NEW, F.transform(FOUND, lambda m: pseudonym(m, key)))
    n = F.coalesce(F.size(F.filter(F.arrays_zip(FOUND, NEW), lambda p: p[FOUND] != p[NEW])), F.lit(0))
    new = F.concat_ws("", F.flatten(F.zip_with(
        F.split("text", PERSONAL, -1), NEW, lambda a, b: F.array(a, F.coalesce(b, F.lit(""))))))
    text = F.when(F.size(FOUND) > 0, new).otherwise(F.col("text"))
    return named.select(*[text.alias(c) if c == "text" else F.col(c) for c in columns],
                        F.greatest(n, F.lit(0)).alias("n_replaced"))


def session_key(spark: SparkSession) -> str:
    """The key of the session's ``spark.hisab.pseudonym.key``.

    Without the setting it is a new random key, which links equal values within
    one run only and which nobody can use afterwards.
    """
    return spark.conf.get(KEY_SETTING, None) or secrets.token_hex(16)


def pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with personal data replaced, by the session's key."""
    documents = read_table(spark, folder, "documents")
    return pseudonymise(documents.select("doc_id", "text"), session_key(spark))
