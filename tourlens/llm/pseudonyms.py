"""Replace personal data in texts by pseudonyms of the same format.

Each value is permuted within its format by a keyed Feistel network: a card number stays a
valid card number, an address an address, a date a date. The same value gets the same
pseudonym in every document, so records stay linked, and only the key's holder can
reverse it. Everything is built from column functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 10

# What is looked for. Lookbehinds keep a match from starting inside a longer run, which also
# keeps the search linear on very long words.
PATTERNS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@(?=[A-Za-z0-9])(?:[A-Za-z0-9-]++\.){1,127}[A-Za-z]{2,}+",
    "secret": r"(?i:(?<![a-z])(?:password|passwd|secret|token|api_?key)\s{0,3}[=:]\s{0,3}[\"']?[A-Za-z0-9+/_-]{8,}+)",
    # With +1, with an area code set apart, or as bare digits; those are most often other numbers,
    # so only area codes and exchanges in use count there. Other countries' numbers are left out.
    "phone": r"(?:(?<![\w+])|(?=\())(?:\+1[ .-]?(?:\(\d{3}\)|\d{3})[ .-]?\d{3}[ .-]?\d{4}(?!\d)"
             r"|(?<!\d[.-]|\+\d{1,3}[ .-]?)(?:(?:1[ .-]?)?(?:\(\d{3}\)[ .-]?|\d{3}[ .-])\d{3}[ .-]?\d{4}(?!\d|-\d)"
             r"|1?[2-9]\d{2}[2-9]\d{6}(?!\w|[.-]\d)))",
    "address": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)\.){3}(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)(?!\d|\.\d)",
    "social": r"(?<![\d-])(?!000|666|9)\d{3}-(?!00)\d{2}-(?!0000)\d{4}(?![\d-])",
    "date": r"(?<![\d-])(?:19|20)\d{2}-(?:0[1-9]|1[0-2])-(?:0[1-9]|[12]\d|3[01])(?![\d-])",
    "card": r"(?<![\d-])(?:\d{13,19}|\d{4}[ -]\d{4}[ -]\d{4}[ -]\d{4}|3\d{3}[ -]\d{6}[ -]\d{5})(?![\d-])",
}
ANY = "|".join(PATTERNS.values())

# Days are permuted in spans of 65,536, about 179 years; the first starts here.
FIRST_DAY = "1900-01-01"


def _luhn(digits: Column) -> Column:
    return F.call_function("luhn_check", digits)


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _feistel(left: Column, right: Column, left_size, right_size, tweak: Column, use: Callable) -> Column:
    """``use`` of the pair (left, right) permuted below the two sizes; every round changes one half."""
    def turn(state: Column, r: Column) -> Column:
        def noise(x: Column) -> Column:
            return F.conv(F.substring(F.sha2(F.concat_ws("|", tweak, r, x), 256), 1, 12), 16, 10).cast("long")
        a, b = state["a"], state["b"]
        return F.struct(F.when(r % 2 == 0, (a + noise(b)) % left_size).otherwise(a).alias("a"),
                        F.when(r % 2 == 1, (b + noise(a)) % right_size).otherwise(b).alias("b"))
    start = F.struct(left.cast("long").alias("a"), right.cast("long").alias("b"))
    return _let(F.reduce(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, turn), lambda done: use(done["a"], done["b"]))


def _digits(digits: Column, tweak: Column) -> Column:
    """Permute strings of 2 to 36 digits of one length."""
    n = F.length(digits)
    half = F.floor(n / 2).cast("int")
    size = lambda k: F.rpad(F.lit("1"), k + 1, "0").cast("long")
    return _feistel(
        F.substring(digits, F.lit(1), half), F.substring(digits, half + 1, n - half), size(half), size(n - half),
        F.concat_ws("|", tweak, n),
        lambda a, b: F.concat(F.lpad(a.cast("string"), half, "0"), F.lpad(b.cast("string"), n - half, "0")))


def _refill(value: Column, characters: Column) -> Column:
    """``value`` with its digits replaced in turn by ``characters``."""
    def step(state: Column, c: Column) -> Column:
        hit = c.rlike("[0-9]")
        return F.struct(F.concat(state["out"], F.when(hit, F.substring(characters, state["i"], F.lit(1))).otherwise(c)).alias("out"),
                        (state["i"] + hit.cast("int")).alias("i"))
    start = F.struct(F.lit("").alias("out"), F.lit(1).alias("i"))
    return F.reduce(F.split(value, ""), start, step)["out"]


def _letters(value: Column, tweak: Column) -> Column:
    """Permute the letters and digits of a name or code, a-z among themselves and 0-9 too.

    In every round the characters of one half move by amounts that depend on the key and on the
    whole other half, so values that begin alike have unrelated pseudonyms. A hexadecimal
    value stays one.
    """
    letters = F.when(value.rlike("^[0-9a-f]+$"), 6).otherwise(26)

    def turn(state: Column, r: Column) -> Column:
        def moved(half: Column, other: Column) -> Column:
            def step(seed: Column, c: Column, i: Column) -> Column:
                noise = F.conv(F.substring(F.sha2(F.concat_ws("|", seed, i), 256), 1, 12), 16, 10).cast("long")
                within = lambda low, size: F.char((F.ascii(c) - low + noise) % size + low)
                return (F.when(c.rlike("[a-z]"), within(97, letters)).when(c.rlike("[A-Z]"), within(65, 26))
                        .when(c.rlike("[0-9]"), within(48, 10)).otherwise(c))
            return _let(F.sha2(F.concat_ws("|", tweak, r, other), 256),
                        lambda seed: F.array_join(F.transform(F.split(half, ""), lambda c, i: step(seed, c, i)), ""))
        a, b = state["a"], state["b"]
        return F.struct(F.when(r % 2 == 0, moved(a, b)).otherwise(a).alias("a"), F.when(r % 2 == 1, moved(b, a)).otherwise(b).alias("b"))

    half = F.floor(F.length(value) / 2).cast("int")
    start = F.struct(F.substring(value, F.lit(1), half).alias("a"), F.substring(value, half + 1, F.length(value)).alias("b"))
    return _let(F.reduce(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, turn), lambda done: F.concat(done["a"], done["b"]))


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one match of ``ANY``; a value that fails its check stays as it is."""
    is_a = lambda kind: value.rlike(f"^(?:{PATTERNS[kind]})$")
    tweak = lambda kind: F.lit(f"{key}|{kind}")
    digits = F.regexp_replace(value, r"\D", "")

    octets = F.transform(F.split(value, r"\."), lambda o: o.cast("int"))
    address = _let(octets, lambda o: _feistel(
        o[0] * 256 + o[1], o[2] * 256 + o[3], 65536, 65536, tweak("address"),
        lambda a, b: F.concat_ws(".", F.floor(a / 256), a % 256, F.floor(b / 256), b % 256)))

    origin = F.lit(FIRST_DAY).cast("date")
    date = _let(F.datediff(F.try_to_date(value, "yyyy-MM-dd"), origin), lambda day: _feistel(
        F.floor(day % 65536 / 256), day % 256, 256, 256, tweak("date"),
        lambda a, b: F.date_format(F.date_add(origin, (F.floor(day / 65536) * 65536 + a * 256 + b).cast("int")), "yyyy-MM-dd")))

    # The first digit names the card's network, the last one is its check digit.
    body = F.concat(F.substring(digits, 1, 1), _digits(F.substring(digits, F.lit(2), F.length(digits) - 2), tweak("card")))
    card = _let(body, lambda d: F.filter(
        F.transform(F.sequence(F.lit(0), F.lit(9)), lambda c: F.concat(d, c.cast("string"))), _luhn)[0])

    # The country code, if any, and the first digit of the area code stay.
    phone = F.concat(F.substring(digits, F.lit(1), F.length(digits) - 9), _digits(F.substring(digits, -9, 9), tweak("phone")))
    social = F.concat(F.substring(digits, 1, 1), _digits(F.substring(digits, 2, 8), tweak("social")))
    refilled = lambda characters: _let(characters, lambda c: _refill(value, c))
    name = F.regexp_extract(value, r"^(.*?@|.*?[=:]\s*[\"']?)(.*)$", 1)
    rest = F.substring(value, F.length(name) + 1, F.length(value))
    return (F.when(is_a("email"), F.concat(_letters(name, tweak("email")), rest))
            .when(is_a("secret"), F.concat(name, _letters(rest, tweak("secret"))))
            .when(is_a("phone"), refilled(phone))
            .when(is_a("address"), address)
            .when(is_a("social"), refilled(social))
            .when(is_a("date"), F.coalesce(date, value))
            .when(is_a("card") & _luhn(digits), refilled(card))
            .otherwise(value))


def pseudonymize(docs: DataFrame, key: str, column: str = "text") -> DataFrame:
    """``docs`` with personal data in ``column`` replaced, and ``n_replaced``, the values that changed.

    Replaced are e-mail addresses (their local part), values of passwords and tokens, North
    American phone numbers, IPv4 addresses, social security numbers, ISO dates, and card
    numbers with a right check digit. Other text stays as it is, byte for byte.

    A null text stays null with 0 replaced; all other columns, rows and repeats are kept. An
    ``n_replaced`` column in the input is overwritten.
    """
    text = F.col(column)
    # Matches are set off by a mark that the text can't hold, so the search runs once.
    mark = F.concat(F.lit("\ue000"), F.hex(F.xxhash64(text)), F.lit("\ue000"))
    # Every pattern needs one of these characters.
    marked = F.when(text.rlike("[0-9@=:]"), F.regexp_replace(text, F.lit(ANY), F.concat(mark, F.lit("$0"), mark)))
    return (docs.withColumn("n_replaced", F.split(marked, mark))
            .withColumn("n_replaced", F.struct(F.col("n_replaced").alias("old"), F.transform(
                "n_replaced", lambda v, i: F.when(i % 2 == 1, pseudonym(v, key)).otherwise(v)).alias("new")))
            .withColumns({
                column: F.coalesce(F.array_join("n_replaced.new", ""), text),
                "n_replaced": F.coalesce(F.size(F.filter(F.arrays_zip("n_replaced.old", "n_replaced.new"),
                                                         lambda v: v["old"] != v["new"])), F.lit(0)).cast("long")}))
