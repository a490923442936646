"""Personal data replaced by surrogates of the same type and look.

The same entity gets the same surrogate in all texts, different ones never
share one.  Surrogates follow from a secret key, so they can't be traced back
without it.  Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staystar.llm.tables import checkpointed, content_key, stored, unused

FEMALE = "Mrs|Ms|Miss|Frau|Madame|Mme|Mlle|Señora|Sra|Госпожа|Г-жа"
MALE = "Mr|Mister|Herr|Monsieur|Señor|Sr|Господин|Г-н"
TITLE = rf"(?:{FEMALE}|{MALE}|Dr|Prof)\.?\x20"
EMAIL = r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
ADDRESS = r"(?<![\w.])(?:\d{1,3}\.){3}\d{1,3}(?!\w|\.\d)"
CARD = r"(?<![\w.+-])(?!00)\d(?:[\x20-]?\d){12,18}(?![\w-])"
GAP = r"[\x20\u00a0\u202f./\u2011-]"
PHONES = [
    rf"(?:\+|00)[1-9](?:[()\x20\u00a0\u202f./\u2011-]{{0,3}}\d){{6,14}}",  # with a country code, grouped in any way
    rf"(?:\(\d{{2,4}}\)|\d{{2,4}}){GAP}?\d{{3}}{GAP}\d{{4}}",  # 555-010-2233
    r"[2-9]\d{9}",
    rf"0[1-9](?:{GAP}?\d\d){{4}}",  # 06 12 34 56 78
    rf"(?:\(0[1-9]\d{{1,4}}\)|0[1-9]\d{{1,4}}){GAP}{{0,3}}\d{{3,8}}(?:[\x20\u00a0-]\d{{2,5}}){{0,3}}",  # 030 901820, 020 7946 0958
    rf"0[1-9]\d{{1,3}}(?:{GAP}\d\d){{3,4}}",  # 030 90 18 20
    r"[6-9]\d{2}(?:[\x20\u00a0-]?\d{3}){2}",  # 612 345 678
    rf"(?:[6-9]\d{{2}}{GAP}\d\d|[89]\d{GAP}\d{{3}}){GAP}\d\d{GAP}\d\d",  # 912 34 56 78, 91 234 56 78
]
# National numbers have eight digits or more.
PHONE = rf"(?<![\w+])(?<!\d[.,-])(?=(?:[^\d\n]{{0,3}}\d){{8}})(?:{'|'.join(PHONES)})(?![\w-]|[.,]\d)"
SOCIAL = r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])"
WORD = r"\p{Lu}(?=[\p{L}'’-]*\p{L})\p{L}*+(?:['’-](?!s(?!\p{L}))\p{L}++)*+"  # without the 's of a genitive
NAME = rf"(?<![\p{{L}}\p{{N}}]){TITLE}{WORD}(?:\x20{WORD}){{0,2}}"
MENTION = rf"(?<![\p{{L}}\p{{N}}]){WORD}"
KINDS = {"email": EMAIL, "address": ADDRESS, "card": CARD, "social": SOCIAL, "phone": PHONE, "name": NAME}
# None starts right after a Latin letter or a digit; asking that first spares most places the other tests.
ENTITY = rf"(?<![A-Za-z0-9])(?:{'|'.join(KINDS.values())})"

NUMBERS = ["card", "social", "phone"]

LATIN = "ba be bi bo da de do fa fe ga go ka ke la le li lo ma me mi mo na ne no ra re ri ro sa se ta to".split()
CYRILLIC = "ба бе би бо да де до фа га го ка ке ла ле ли ло ма ме ми мо на не но ра ре ри ро са се та то ва".split()
ENDINGS = {("latin", "female"): "na", ("latin", "male"): "n", ("latin", ""): "l",
           ("cyrillic", "female"): "на", ("cyrillic", "male"): "н", ("cyrillic", ""): "к"}


def _kind(hit: Column) -> Column:
    kind = F.lit(None)
    for name, pattern in reversed(KINDS.items()):
        kind = F.when(hit.rlike(f"^(?:{pattern})$"), name).otherwise(kind)
    return kind


def _digest(key: str, *parts: Column) -> Column:
    return F.sha2(F.concat_ws("\x1f", F.lit(key), *[p.cast("string") for p in parts]), 256)


def _letters(digest: Column) -> Column:
    return F.translate(digest, "0123456789", "ghjkmnpqrs")


def _digits(digest: Column) -> Column:
    return F.translate(digest, "abcdef", "280537")


def _same_shape(value: Column, digest: Column) -> Column:
    """Letters become letters and digits digits; other signs stay."""
    def one(c: Column, i: Column) -> Column:
        at = (i % 64 + 1).cast("int")
        return (F.when(c.rlike(r"\d"), F.substring(_digits(digest), at, F.lit(1)))
                .when(c.rlike(r"\p{L}"), F.substring(_letters(digest), at, F.lit(1))).otherwise(c))
    return F.array_join(F.transform(F.split(value, ""), one), "")


def _numbers(text: Column) -> Column:
    return F.regexp_replace(text, r"\D", "")


def _written_as(hit: Column, number: Column) -> Column:
    """The digits of ``number`` with the separators of ``hit``."""
    return F.array_join(F.transform(F.split(hit, ""), lambda c, i: F.when(c.rlike(r"\d"), F.substring(
        _numbers(number), F.length(_numbers(F.substring(hit, F.lit(1), i + 1))), F.lit(1))).otherwise(c)), "")


def _luhn(number: Column) -> Column:
    return F.call_function("luhn_check", number)


def _card(value: Column, digest: Column) -> Column:
    """A number whose check digit is right if that of the original is."""
    filled = _same_shape(value, digest)
    body = F.substring(filled, F.lit(1), F.length(filled) - 1)
    right = _luhn(_numbers(value))
    last = F.filter(F.array(*[F.lit(str(d)) for d in range(10)]),
                    lambda d: _luhn(F.concat(_numbers(body), d)) == right)
    return F.concat(body, F.element_at(last, 1))


def _name(script: Column, gender: Column, digest: Column, attempt: Column) -> Column:
    """Two syllables and an ending by gender; one syllable more for each attempt that met another's name."""
    def syllables(options: list[str]) -> Column:
        some = F.array(*map(F.lit, options))
        return F.array_join(F.transform(F.sequence(F.lit(0), attempt + 1), lambda i: F.element_at(
            some, (F.conv(F.substring(digest, (i * 2 % 62 + 1).cast("int"), F.lit(2)), 16, 10).cast("int") % len(options) + 1))), "")
    ending = F.lit("")
    for (s, g), text in ENDINGS.items():
        ending = F.when((script == s) & (gender == g), text).otherwise(ending)
    return F.concat(F.when(script == "cyrillic", syllables(CYRILLIC)).otherwise(syllables(LATIN)), ending)


def _surrogate(key: str) -> Column:
    kind, value, attempt = F.col("kind"), F.col("value"), F.col("attempt")
    digest = _digest(key, kind, value, attempt)
    octets = F.transform(F.sequence(F.lit(0), F.lit(3)), lambda i: (
        F.conv(F.substring(digest, (i * 4 + 1).cast("int"), F.lit(4)), 16, 10).cast("int") % 254 + 1).cast("string"))
    local, domain = F.substring_index(value, "@", 1), F.substring_index(value, "@", -1)
    site = F.substring(_letters(_digest(key, domain)), 1, 6)
    country = F.when(kind == "phone", F.regexp_extract(value, r"^(?:(?:\+|00)\d{1,2}|0)", 0)).otherwise("")
    return (F.when(kind == "email", F.concat(_same_shape(local, digest), F.when(attempt > 0, attempt.cast("string"))
                                             .otherwise(""), F.lit("@"), site, F.lit(".example.com")))
            .when(kind == "address", F.array_join(octets, "."))
            .when(kind == "card", _card(value, digest))
            .when(kind.isin("given", "family"), _name(F.col("script"), F.col("gender"), digest, attempt))
            .otherwise(F.concat(country, _same_shape(F.substring(value, F.length(country) + 1, F.length(value)), digest))))


def distinct_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """``entities`` (kind, gender, script, value) with a surrogate that no other entity of the kind has.

    A surrogate that equals an entity in the data, or that of an entity settled
    before, is drawn again until none clashes.
    """
    current = stored(entities.withColumn("attempt", F.lit(0)).withColumn("surrogate", _surrogate(key)), "surrogates")
    originals = current.select("kind", F.col("value").alias("surrogate")).distinct()
    while True:
        first = current.groupBy("kind", "surrogate").agg(F.count("*").alias("n"), F.min(
            F.struct("attempt", "value", "gender", "script")).alias("owner")).where("n > 1").drop("n")
        real = originals.withColumn("real", F.lit(True))
        marked = (current.join(first, ["kind", "surrogate"], "left").join(real, ["kind", "surrogate"], "left")
                  .withColumn("again", F.col("real").isNotNull() | (F.col("owner").isNotNull() & (
                      F.col("owner") != F.struct("attempt", "value", "gender", "script")))))
        marked = checkpointed(marked.select(*current.columns, "again"))
        if marked.where("again").isEmpty():
            return marked.drop("again", "attempt")
        current = (marked.withColumn("attempt", F.col("attempt") + F.col("again").cast("int")).drop("surrogate")
                   .withColumn("surrogate", F.lit(None).cast("string")).drop("surrogate", "again")
                   .withColumn("surrogate", _surrogate(key)).select(current.columns))


def _entity_parts(hits: DataFrame) -> DataFrame:
    """Each found text split into what gets a surrogate: names by word, all else as a whole."""
    title = F.when(F.col("kind") == "name", F.regexp_extract("hit", f"^{TITLE}", 0)).otherwise("")
    words = F.when(F.col("kind") == "name", F.split(F.expr("substring(hit, length(title) + 1)"), " ")).otherwise(F.array("hit"))
    split = (hits.withColumn("title", title).withColumn("words", words)
             .select("hit", "kind", "title", F.size("words").alias("n"), F.posexplode("words").alias("at", "word")))
    gender = (F.when(F.col("title").rlike(f"^(?:{FEMALE})\\b"), "female")
              .when(F.col("title").rlike(f"^(?:{MALE})\\b"), "male").otherwise(""))
    script = F.when(F.col("word").rlike(r"\p{IsCyrillic}"), "cyrillic").otherwise("latin")
    part = F.when(F.col("kind") != "name", F.col("kind")).when(F.col("at") == F.col("n") - 1, "family").otherwise("given")
    # a number is the same however it is grouped
    value = F.when(F.col("kind").isin(NUMBERS), F.regexp_replace("word", r"[^\d+]", "")).otherwise(F.lower("word"))
    return split.select(
        "hit", "title", "at", "word", part.alias("kind"), value.alias("value"), script.alias("script"),
        # Latin family names don't change with gender; Mr and Mrs of one name keep one
        F.when((part == "given") | ((part == "family") & (script == "cyrillic")), gender).otherwise("").alias("gender"))


def _in_case_of(word: Column, surrogate: Column) -> Column:
    return F.when(word == F.upper(word), F.upper(surrogate)).otherwise(F.initcap(surrogate))


def replacements(hits: DataFrame, key: str) -> DataFrame:
    """Each found text, the column ``hit``, with what replaces it and the names in it.

    The columns are hit, replaced and names, an array of (value, kind, surrogate).
    """
    parts = stored(_entity_parts(hits.select("hit").distinct().withColumn("kind", _kind(F.col("hit")))), "entity-parts")
    columns = ["kind", "gender", "script", "value"]
    drawn = distinct_surrogates(parts.select(columns).distinct(), key)
    named = F.col("kind").isin("given", "family")
    looks = (F.when(named, _in_case_of(F.col("word"), F.col("surrogate")))
             .when(F.col("kind").isin(NUMBERS), _written_as(F.col("word"), F.col("surrogate"))).otherwise(F.col("surrogate")))
    words = F.array_sort(F.collect_list(F.struct("at", looks.alias("text"))))
    names = F.collect_list(F.when(named, F.struct("value", "kind", "surrogate")))
    joined = parts.join(drawn, columns).groupBy("hit", "title").agg(words.alias("words"), names.alias("names"))
    return stored(joined.select("hit", F.concat("title", F.array_join(
        F.transform("words", lambda w: w["text"]), " ")).alias("replaced"), "names"), "replacements")


def _with_mentions(text: Column, names: Column) -> Column:
    """``text`` with each whole word that ``names`` maps to a surrogate replaced."""
    found = F.regexp_extract_all(text, F.lit(MENTION), F.lit(0))
    new = F.transform(found, lambda word: F.coalesce(_in_case_of(word, F.element_at(names, F.lower(word))), word))
    return F.array_join(F.zip_with(F.split(text, MENTION, -1), F.concat(new, F.array(F.lit(""))),
                                   lambda gap, put: F.concat(gap, put)), "")


def pseudonymised(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """``docs`` with personal data in the texts replaced; other rows and columns stay as they are.

    Finds e-mail and IP addresses, card, phone and social security numbers, and
    names after a title, which are then replaced wherever the same text mentions
    them.  Null and empty texts stay.  Only texts with a finding are joined to
    what replaces it, each distinct text once.
    """
    text = F.col(text_col)
    key_col, hits_col, map_col, names_col = (unused(docs, name) for name in ("text_key", "text_hits", "text_map", "text_names"))
    searched = stored(docs.withColumn(hits_col, F.regexp_extract_all(text, F.lit(ENTITY), F.lit(0))), "entities")
    any_hit = F.coalesce(F.size(hits_col) > 0, F.lit(False))
    touched = searched.where(any_hit).withColumn(key_col, content_key(text))
    each = stored(touched.select(F.col(key_col), F.explode(hits_col).alias("hit")).distinct(), "entity-places")
    replaced = each.join(replacements(each, key), "hit")
    # a word that is both kinds of name in one text is mentioned as the family name
    names = (replaced.select(key_col, F.explode("names").alias("name")).groupBy(key_col, F.col("name.value").alias("value"))
             .agg(F.min(F.struct("name.kind", "name.surrogate")).alias("first")).groupBy(key_col)
             .agg(F.map_from_entries(F.collect_list(F.struct("value", "first.surrogate"))).alias(names_col)))
    maps = (replaced.groupBy(key_col).agg(F.map_from_entries(F.collect_list(F.struct("hit", "replaced"))).alias(map_col))
            .join(names, key_col, "left"))
    between = F.split(text, ENTITY, -1)
    between = F.when(F.col(names_col).isNull(), between).otherwise(
        F.transform(between, lambda gap: _with_mentions(gap, F.col(names_col))))
    after = F.concat(F.transform(hits_col, lambda hit: F.element_at(map_col, hit)), F.array(F.lit("")))
    new = F.array_join(F.zip_with(between, after, lambda gap, put: F.concat(gap, put)), "")
    done = touched.join(maps, key_col).withColumn(text_col, new).select(docs.columns)
    return done.unionByName(searched.where(~any_hit).select(docs.columns))
