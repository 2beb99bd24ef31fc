"""Replace personal data by keyed surrogates of the same type and format.

The same person, number or address gets the same surrogate in every document,
in whatever format it is written, and two different ones never share one.
Given names are exchanged among the known names of their gender and script, in
a keyed order.  All other surrogates are drawn from a keyed hash of the entity;
a draw that another entity holds, or that occurs in the corpus itself, is
repeated until all are distinct.  Without the secret, originals cannot be
recovered by hashing guesses.
"""

from __future__ import annotations

import hashlib
import os
import secrets
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.llm.common import carried, with_text, written
from reelrank.llm.given_names import GIVEN_NAMES

#: Syllables that invented surnames are made of.
SURNAME_SYLLABLES = {
    "latin": "bar del fen gor hal kem lin mor nar pol ros sel tam ver wil zan".split(),
    "cyrillic": "бар вел гор дан зар кам лин мор нов пол рос сел там фед чер шан".split(),
}
TITLES = "Mr Mrs Ms Miss Dr Herr Frau Monsieur Madame Mme Señor Señora Sr Sra Господин Госпожа".split()

#: The given names by their first two letters, so that few alternatives are tried.
_given = "|".join(f"{start}(?:{'|'.join(name[2:] for name in names)})" for start, names in groupby(
    sorted((name for names in GIVEN_NAMES.values() for name in names), key=lambda name: (name[:2], -len(name))), lambda name: name[:2]))
_surname = r"\p{Lu}\p{L}++(?:-\p{Lu}\p{L}++)?"
#: Phone numbers: 3-3-4; with a country code, by the length that is usual there; and as written within
#: France, Germany or Britain, Spain, and Russia.  No further digits stand beside the latter.
_own_layouts = (r"0[1-9](?<gap>[ .-])\d\d(?:\k<gap>\d\d){3}|(?:\(0[1-9]\d{1,3}\) ?|0[1-9]\d{1,3}[ /-])(?:\d{5,8}|\d{3,4} \d{3,4})"
                r"|[6-9]\d\d(?: \d\d){3}|[89]\d \d{3} \d\d \d\d|8[ -]?\(?\d{3}\)?[ -]\d{3}[ -]\d\d[ -]\d\d")
_three_three_four = r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\)[ .-]?|\d{3}[ .-])\d{3}[ .-]\d{4}"
_digit = r"(?:[ ./()-]{0,2}\d)"
_abroad = (rf"\+(?:3[34](?: ?\(0\))?{_digit}{{9}}|(?:1|7|44)(?: ?\(0\))?{_digit}{{9,10}}"
           rf"|(?!1|7|3[34]|44)[2-9]{_digit}{{7,14}})")
#: What stands before the subscriber's own number: the country code, or the digit dialled instead of it.
PHONE_PREFIX = (r"^(?:\+(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})[ ./-]*(?:\(?0\)?)?"
                r"|\(?0|8(?=[ (-]*\d{3}[) -]+\d{3}[ -]\d\d[ -]\d\d$))")
#: What counts as personal data, by type; each begins where no word does before it.
PATTERNS = {
    "key": r"(?<=password=)[^\s\"']++|(?:AKIA[0-9A-Z]{16}|[0-9a-fA-F]{40})(?!\w)",
    "email": r"[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)++",
    "ip": r"(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\w)",
    "phone": rf"(?:{_three_three_four}|{_abroad})(?![\w-])|(?<!\d[ .-])(?:{_own_layouts})(?![ .-]?\d|[\w-])",
    "card": r"\d(?:[ -]?\d){12,18}(?![\w-])",
}
HEX_KEY = "^[0-9a-fA-F]{40}$"
#: Names: a given name before another capitalised word, and a surname after a given name or a title.
#: The lookaheads come first, since few positions pass them.
NAME = (rf"(?=\p{{Lu}}\p{{L}}{{2,14}}+ \p{{Lu}}\p{{L}})(?<!\p{{L}})(?:{_given})(?= )"
        rf"|(?=\p{{Lu}}\p{{L}})(?<=[\p{{L}}.] )(?<=(?<!\p{{L}})(?:{_given}|(?:{'|'.join(TITLES)})\.?) ){_surname}")
ANY_ENTITY = rf"(?<![\w.%+-])(?:{'|'.join(PATTERNS.values())})|{NAME}"


def _kind(mention: Column) -> Column:
    """The type of a mention, with gender and script for names."""
    kind = (F.when(mention.contains("@") & mention.rlike(f"^(?:{PATTERNS['email']})$"), "email")
            .when(mention.rlike(f"^(?:{PATTERNS['ip']})$"), "ip")
            .when(mention.rlike(f"^(?:{PATTERNS['phone']})$"), "phone")
            .when(mention.rlike(f"^(?:{PATTERNS['card']})$"), "card"))
    for group, names in GIVEN_NAMES.items():
        kind = kind.when(mention.isin(names), f"given-{group}")
    named = ~mention.rlike("[0-9]") & mention.rlike(f"^{_surname}$")
    return (kind.when(named & F.lower(mention).rlike(r"^\p{IsCyrillic}.*(?:[оеё]в|ин|ск)(?:а|ая)$"), "surname-cyrillic-female")
            .when(named & mention.rlike(r"^\p{IsCyrillic}"), "surname-cyrillic")
            .when(named, "surname-latin").otherwise("key"))


def _entity(kind: Column, mention: Column) -> Column:
    """One form for all the ways in which an entity is written."""
    digits = F.regexp_replace(mention, r"\D", "")
    own_number = F.regexp_replace(F.regexp_replace(mention, PHONE_PREFIX, ""), r"\D", "")
    return (F.when((kind == "phone") & mention.rlike(f"^{_three_three_four}$"), F.right(digits, F.lit(10)))
            .when(kind == "phone", own_number).when(kind == "card", digits)
            .when((kind == "key") & ~mention.rlike(HEX_KEY), mention).otherwise(F.lower(mention)))


def _pick(options: list[str], digest: Column, at: Column) -> Column:
    """One of the options, by four hex digits of the digest."""
    number = F.conv(F.substr(digest, at * 4 + 1, F.lit(4)), 16, 10).cast("int")
    return F.get(F.array(*[F.lit(o) for o in options]), number % len(options))


def _same_shape(text: Column, digest: Column) -> Column:
    """``text`` with every digit and letter replaced by one of its own class."""
    letters = F.translate(digest, "0123456789abcdef", "bcdfghjklmnprstv")
    digits = F.translate(digest, "abcdef", "135790")

    def other(char, i):
        at = i % 128 + 1
        return (F.when(char.rlike("[0-9]"), F.substr(digits, at, F.lit(1)))
                .when(char.rlike(r"\p{Lu}"), F.upper(F.substr(letters, at, F.lit(1))))
                .when(char.rlike(r"\p{L}"), F.substr(letters, at, F.lit(1))).otherwise(char))
    return F.array_join(F.transform(F.split(text, ""), other), "")


def _card(entity: Column, digits: Column) -> Column:
    """A card number of the same issuer and length with a valid check digit."""
    body = F.concat(F.left(entity, F.lit(1)), F.substr(digits, F.lit(1), F.length(entity) - 2))
    value = lambda i: F.substr(F.reverse(body), i, F.lit(1)).cast("int")
    doubled = lambda i: F.when(i % 2 == 1, value(i) * 2 - F.when(value(i) > 4, 9).otherwise(0)).otherwise(value(i))
    total = F.aggregate(F.sequence(F.lit(1), F.length(body)), F.lit(0), lambda s, i: s + doubled(i))
    return F.concat(body, ((10 - total % 10) % 10).cast("string"))


def _draw(secret: str) -> Column:
    """The surrogate of ``kind, entity`` at this ``attempt``; later attempts have more room."""
    keyed = lambda *parts: F.sha2(F.concat_ws("|", F.lit(secret), *parts), 512)
    digest = keyed("kind", "entity", F.col("attempt").cast("string"))
    digits = F.translate(digest, "abcdef", "135790")
    entity, longer = F.col("entity"), F.floor(F.col("attempt") / 3).cast("int")
    domain = F.substring_index(entity, "@", -1)
    extra = F.substr(F.translate(digest, "0123456789abcdef", "bcdfghjklmnprstv"), F.lit(100), F.col("attempt"))
    picked = lambda options, last: F.transform(F.sequence(F.lit(0), last), lambda i: _pick(options, digest, i))
    octet = lambda i: (F.conv(F.substr(digest, F.lit(4 * i + 1), F.lit(4)), 16, 10).cast("int") % 254 + 1).cast("string")
    surrogate = (
        F.when(F.col("kind") == "email", F.concat(
            _same_shape(F.substring_index(entity, "@", 1), digest), extra, F.lit("@"),
            F.translate(F.left(keyed(F.lit("domain"), domain), F.lit(10)), "0123456789", "ghijklmnop"), F.lit(".example.com")))
        .when(F.col("kind") == "ip", F.concat_ws(".", *[octet(i) for i in range(4)]))
        .when(F.col("kind") == "phone", F.concat(
            _pick(list("23456789"), digest, F.lit(30)), F.substr(digits, F.lit(1), F.lit(2)),
            _pick(list("23456789"), digest, F.lit(31)), F.substr(digits, F.lit(3), F.length(entity) - 4)))
        .when(F.col("kind") == "card", _card(entity, digits))
        .when(F.col("kind") == "key", F.when(entity.startswith("AKIA"), F.concat(
            F.lit("AKIA"), _same_shape(F.substr(entity, F.lit(5)), digest)))
            .when(entity.rlike(HEX_KEY), F.left(digest, F.lit(40)))
            .otherwise(F.concat(_same_shape(entity, digest), extra))))
    for script, syllables in SURNAME_SYLLABLES.items():
        name = F.array_join(picked(syllables, longer + 2), "")
        surrogate = (surrogate.when(F.col("kind") == f"surname-{script}", name)
                     .when(F.col("kind") == f"surname-{script}-female", F.concat(name, F.lit("ова"))))
    return surrogate


def exchanged_names(secret: str) -> dict[str, str]:
    """For every known given name another one of its gender and script, each exactly once, in lower case."""
    exchanged, keyed = {}, lambda name: hashlib.sha256(f"{secret}|{name}".encode()).digest()
    for names in GIVEN_NAMES.values():
        order = sorted({name.lower() for name in names} - exchanged.keys(), key=keyed)
        exchanged |= zip(order, order[1:] + order[:1])
    return exchanged


def own_secret() -> str:
    """The secret that ``SURROGATE_SECRET`` names in the environment, or a random one for this run."""
    return os.environ.get("SURROGATE_SECRET") or secrets.token_hex(32)


def assign_surrogates(entities: DataFrame, secret: str) -> DataFrame:
    """``kind, entity, surrogate``: distinct surrogates for distinct ``kind, entity``.

    Of several entities that draw one surrogate the first in order keeps it.
    """
    entities = written(entities.distinct(), "entities")
    taken = entities.select("kind", F.col("entity").alias("surrogate"))
    is_given, names = F.col("kind").startswith("given"), exchanged_names(secret)
    other_name = F.create_map(*[F.lit(name) for pair in names.items() for name in pair])[F.col("entity")]
    settled = entities.where(is_given).select("kind", "entity", other_name.alias("surrogate"))
    waiting = entities.where(~is_given).withColumn("attempt", F.lit(0))
    while True:
        drawn = waiting.withColumn("surrogate", _draw(secret))
        first = drawn.groupBy("kind", "surrogate").agg(F.min("entity").alias("holder"))
        free = first.join(taken, ["kind", "surrogate"], "left_anti")
        result = written(drawn.join(free, ["kind", "surrogate"], "left"), "surrogates")
        held = F.coalesce(F.col("holder") == F.col("entity"), F.lit(False))
        new = result.where(held).select("kind", "entity", "surrogate")
        settled = settled.union(new)
        waiting = result.where(~held).select("kind", "entity", (F.col("attempt") + 1).alias("attempt"))
        if waiting.isEmpty():
            return settled
        taken = taken.union(new.select("kind", "surrogate"))


def _in_format(kind: Column, mention: Column, surrogate: Column) -> Column:
    """The surrogate in the format of the mention: its separators and its case."""
    def digit(char, i):
        after = F.length(F.regexp_replace(F.substr(mention, i + 1), r"\D", ""))
        at = F.length(surrogate) - after + 1
        return F.when(char.rlike(r"\d") & (at > 0), F.substr(surrogate, at, F.lit(1))).otherwise(char)
    numbers = F.array_join(F.transform(F.split(mention, ""), digit), "")
    is_name = kind.startswith("given") | kind.startswith("surname")
    capital = F.array_join(F.transform(F.split(surrogate, "-"), F.initcap), "-")
    return (F.when(kind.isin("phone", "card"), numbers).when((kind == "key") & ~mention.rlike(HEX_KEY), surrogate)
            .when((mention == F.upper(mention)) & mention.rlike(r"\p{L}"), F.upper(surrogate))
            .when(is_name, capital).otherwise(surrogate))


def replace_personal_data(docs: DataFrame, secret: str) -> DataFrame:
    """``docs`` with surrogates in ``text`` for all personal data found there.

    ``n_chars``, where present, follows the text.  Texts without personal
    data, null and empty ones stay as they are, and so do all other columns.
    """
    has_entity = F.coalesce(F.col("text").rlike(ANY_ENTITY), F.lit(False))
    hits = written(docs.where(has_entity).select(carried(docs)).withColumns({
        "row": F.monotonically_increasing_id(),
        "mentions": F.regexp_extract_all("doc.text", F.lit(ANY_ENTITY), F.lit(0))}), "personal-data")
    mentions = (hits.select("row", F.posexplode("mentions").alias("at", "mention"))
                .withColumn("kind", _kind(F.col("mention")))
                .withColumn("entity", _entity(F.col("kind"), F.col("mention"))))
    surrogates = assign_surrogates(mentions.select("kind", "entity"), secret)
    replaced = (mentions.join(surrogates, ["kind", "entity"])
                .select("row", "at", _in_format(F.col("kind"), F.col("mention"), F.col("surrogate")).alias("new"))
                .groupBy("row").agg(F.sort_array(F.collect_list(F.struct("at", "new"))).alias("replaced")))
    pieces = F.zip_with(F.split("doc.text", ANY_ENTITY), F.transform("replaced", lambda x: x["new"]),
                        lambda kept, new: F.concat(kept, F.coalesce(new, F.lit(""))))
    changed = hits.join(replaced, "row").select(*with_text(docs, F.array_join(pieces, "")))
    return docs.where(~has_entity).union(changed)
