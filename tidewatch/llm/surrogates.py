"""Replace personal data and secrets by made-up values of the same kind and format.

The same entity gets the same surrogate everywhere, and different entities get different ones: surrogates are
drawn from a keyed hash and checked against each other and against all entities, and those that clash are drawn
again.  Everything runs as DataFrame expressions.
"""

from __future__ import annotations

import secrets
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.llm.stored import stored

#: What counts as an entity, by kind; names are recognised by, and include, the title before them.
KINDS = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@(?:[\p{L}\p{N}-]++\.(?=\p{L}{2}|[\p{L}\p{N}-]++\.))++\p{L}{2,}",
    "ip": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\d]|\.\d)",
    "card": r"(?<!\d)\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,7}(?!\d)",
    "phone": r"(?<![\d+])\+?\d{0,3}[ .-]?\(\d{2,4}\)[ .-]?\d{3,4}[ .-]?\d{3,4}(?!\d)|(?<![\d+])\+\d{1,3}(?:[ .-]?\d{2,4}){2,4}(?!\d)",
    "key": r"(?<![A-Za-z0-9])AKIA[A-Z0-9]{16}(?![A-Za-z0-9])",
    "secret": r"(?i:password|passwd|secret|token|api_key) ?[=:] ?\"?(?=[_+/.-]*+[A-Za-z0-9])[A-Za-z0-9_+/.-]{8,}",
    "man": r"(?<!\p{L})(?:Mr|Dr|Herr|Monsieur|M(?=\.)|Señor|Sr|Господин)\.? \p{Lu}[\p{L}'-]+(?: \p{Lu}[\p{L}'-]+)?",
    "woman": r"(?<!\p{L})(?:Mrs|Ms|Frau|Madame|Mme|Señora|Sra|Госпожа)\.? \p{Lu}[\p{L}'-]+(?: \p{Lu}[\p{L}'-]+)?",
}
ENTITY = "|".join(KINDS.values())
#: One of these, or digits, stand in every entity; looking for them first spares most texts the patterns.
SIGNS = ["@", "AKIA", "Mr", "Ms", "Dr", "Herr", "Frau", "Monsieur", "M. ", "Madame", "Mme", "Señor", "Sr", "Госпо"]
#: The same for secrets, in any case.
SECRET_SIGNS = ["password", "passwd", "secret", "token", "api_key"]


def _drawn(entity: Column, secret_key: str, attempt: int) -> Column:
    """A value of the entity's kind and format from a hash of key, attempt and entity.

    Later attempts give longer values, so there are always more of them than entities.
    """
    longer = attempt // 3
    seed = F.concat(F.lit(f"{secret_key}/{attempt}/"), entity)
    code = F.concat(F.sha2(seed, 256), F.sha2(F.concat(seed, F.lit("/")), 256))

    def number(at, below: int) -> Column:
        return F.conv(F.substring(code, at, 4), 16, 10).cast("int") % below

    def of(alphabet: str, at: Column) -> Column:
        return F.substring(F.lit(alphabet), number(at, len(alphabet)) + 1, F.lit(1))

    def character(c: Column, i: Column) -> Column:
        at = i * 3 % 120 + 1
        return (F.when(c.rlike("[0-9]"), of("0123456789", at)).when(c.rlike("[a-z]"), of("abcdefghijklmnopqrstuvwxyz", at))
                .when(c.rlike("[A-Z]"), of("ABCDEFGHIJKLMNOPQRSTUVWXYZ", at)).when(c.rlike(r"\p{Ll}"), of("éèüöñ", at)).otherwise(c))

    def syllables(first: int, ending: str, cyrillic: Column) -> Column:
        latin = F.concat(*(of(a, F.lit(first + k * 4)) for k, a in enumerate(("BDFGKLMNPRSTV", "aeiou", "bdfgklmnprstv", "aeiou", "dklmnrst", *("aeiou", "dklmnrst") * longer))), F.lit(ending))
        return F.when(cyrillic, F.translate(latin, "BDFGKLMNPRSTVaeioubdfgklmnprstv", "БДФГКЛМНПРСТВаеиоубдфгклмнпрств")).otherwise(latin)

    def person(ending: str) -> Column:
        cyrillic, title = entity.rlike(r"\p{IsCyrillic}"), F.substring_index(entity, " ", 1)
        first, last = syllables(1, ending, cyrillic), syllables(33, "", cyrillic)
        return F.when(F.size(F.split(entity, " ")) > 2, F.concat_ws(" ", title, first, last)).otherwise(F.concat_ws(" ", title, last))

    def kind(name: str) -> Column:
        return entity.rlike(f"^(?:{KINDS[name]})$")

    def formatted(text: Column) -> Column:
        more = F.substring(F.translate(code, "abcdef", "012345"), 100, longer)
        return F.concat(F.array_join(F.transform(F.split(text, ""), character), ""), more)

    secret_name = r"^[A-Za-z_]+ ?[=:] ?\"?"
    email = F.concat(formatted(F.substring_index(entity, "@", 1)), F.lit("@mail"), number(97, 1000).cast("string"), F.lit(".example."), F.substring_index(entity, ".", -1))
    return (F.when(kind("email"), email)
            .when(kind("ip"), F.concat_ws(".", F.lit(str(240 + longer % 16 if longer else 10)), *(number(k, 256).cast("string") for k in (1, 5, 9))))
            .when(kind("key"), F.concat(F.lit("AKIA"), formatted(F.substring(entity, 5, 16))))
            .when(kind("secret"), F.concat(F.regexp_extract(entity, secret_name, 0), formatted(F.regexp_replace(entity, secret_name, ""))))
            .when(kind("man"), person("o")).when(kind("woman"), person("a")).otherwise(formatted(entity)))


def surrogate_table(entities: DataFrame, secret_key: str) -> DataFrame:
    """(``entity``, ``surrogate``) for distinct ``entities``: no surrogate twice, and none that is itself an entity."""
    waiting, settled, attempt = entities, None, 0
    while True:
        tried = stored(waiting.select("entity", _drawn(F.col("entity"), secret_key, attempt).alias("surrogate")), "drawn")
        taken = entities.select(F.col("entity").alias("surrogate"))
        if settled is not None:
            taken = taken.unionByName(settled.select("surrogate"))
        won = stored(tried.groupBy("surrogate").agg(F.min("entity").alias("entity")).join(taken, "surrogate", "left_anti").select("entity", "surrogate"), "surrogates")
        settled = won if settled is None else settled.unionByName(won)
        waiting = tried.select("entity").join(won, "entity", "left_anti")
        if waiting.isEmpty():
            return settled
        attempt += 1


def replace_entities(docs: DataFrame, secret_key: str) -> DataFrame:
    """``docs`` with every entity in ``text`` replaced; all rows and columns stay, and texts without entities are unchanged.

    A null text stays null.  Only rows with entities are shuffled, and only once with their text.
    """
    found = F.regexp_extract_all("text", F.lit(ENTITY), F.lit(0))
    signs = reduce(or_, (F.contains(F.col("text"), F.lit(s)) for s in SIGNS), F.col("text").rlike("[0-9]{2}|[0-9][.][0-9]"))
    signs = reduce(or_, (F.contains(F.lower("text"), F.lit(s)) for s in SECRET_SIGNS), signs)
    has = F.coalesce(F.when(signs, F.col("text").rlike(ENTITY)), F.lit(False))
    rows = docs.where(has).select(F.struct(*docs.columns).alias("row"), found.alias("found"), F.split("text", ENTITY, -1).alias("between"))
    rows = stored(rows.withColumn("row_id", F.monotonically_increasing_id()), "with_entities")
    mentions = rows.select("row_id", F.explode(F.array_distinct("found")).alias("entity"))
    table = surrogate_table(stored(mentions.select("entity").distinct(), "entities"), secret_key)
    maps = mentions.join(table, "entity").groupBy("row_id").agg(F.map_from_entries(F.collect_list(F.struct("entity", "surrogate"))).alias("to"))
    pieces = F.zip_with("between", "found", lambda gap, entity: F.concat(gap, F.coalesce(F.element_at(F.col("to"), entity), F.lit(""))))
    changed = rows.join(maps, "row_id").withColumn("new", F.array_join(pieces, ""))
    return docs.where(~has).unionByName(changed.select(*(F.col("new").alias(c) if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns)))


def surrogate_key(spark: SparkSession) -> str:
    """The key in the session's setting ``spark.tidewatch.surrogateKey``; without one, a new key that nobody can guess or use again."""
    return spark.conf.get("spark.tidewatch.surrogateKey", None) or secrets.token_hex(32)


def documents_with_surrogates(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with surrogates for personal data and secrets."""
    return replace_entities(spark.read.parquet(f"{folder}/documents.parquet"), surrogate_key(spark))
