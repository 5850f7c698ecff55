"""Replace personal data in texts with keyed, type-consistent surrogates.

E-mail addresses, phone numbers, payment-card numbers, IPv4 addresses and titled
names are found with one pattern. Every distinct entity gets one surrogate for
the whole corpus, derived from a secret key, so that the same person stays the
same person in all documents. Surrogates keep the format: digits become digits,
vowels vowels, letters of common scripts stay in theirs, and first names match the gender
of the title. A surname has one surrogate, with any title and given name, and
without them elsewhere in the same document. Entities whose surrogates collide are given new ones until all
differ.

Everything is built from DataFrame functions. Only documents that hold an entity
are joined with their surrogates; all others pass through unshuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from patronage.session import ensure_checkpoint_dir

EMAIL = r"[\p{L}\p{M}\p{N}._%+-]+@[\p{L}\p{M}\p{N}-]+(?:\.[\p{L}\p{M}\p{N}-]+)+"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
IPV4 = rf"(?<![\d.])(?:{_OCTET}\.){{3}}{_OCTET}(?!\d|\.\d)"
#: Years in a row, such as 1914-1918, and amounts in groups of three, such as 12.500 or 25 000 000.
_NO_YEARS, _NO_AMOUNT = r"(?!(?:1\d|20)\d\d(?:[ ./-]+(?:1\d|20)\d\d)+(?![ ./-]?\d))", r"(?!\d{1,3}(?:[ .]\d{3})+(?![ .-]?\d))"
_NO_BOOK = r"(?<!\b(?:ISBN|ISSN|DOI|isbn|issn|doi)(?:-1[03])?:?[ ]{0,2})"
CARD = r"(?=\d)(?<!\d|\d[.,])" + _NO_YEARS + _NO_BOOK + r"(?:4(?:[ -]?\d){12}|\d(?:[ -]?\d){13,18})(?!\d)"
_START, _NO_DATE = r"(?=[\d(])(?<![\p{L}\d]|\d[.,/-])" + _NO_BOOK, r"(?!\d{1,4}([./-])\d{1,2}[./-]\d{1,4}(?![./-]?\d))"
#: What announces a number too short to tell by its form.
PHONE_WORD = (r"\b(?:[Pp]hone|[Tt]elephone|[Tt]el|TEL|[Tt]elefono?|[Tt]eléfono|[Tt]éléphone|[Tt]elefonnummer|[Cc]all|[Cc]all us at|[Ff]ax|FAX|[Mm]obile?|[Cc]ell"
              r"|[Mm]óvil|[Pp]ortable|[Hh]andy|[Dd]ial|[Rr]ing|[Tt]ext|[Aa]nrufen|[Rr]ufnummer|[Ll]lame|[Ll]lamar|[Aa]ppele[rz])")
PHONE = "|".join([
    r"(?:\+1[ .-]?|(?<![\p{L}\d.,])1[ .-])(?:\(\d{3}\)|\d{3})[ .-]?\d{3}[ .-]?\d{4}(?!\d)",
    r"(?:\+|(?<![\p{L}\d.,])00)[1-9](?:[ ./()-]{0,2}\d){6,14}(?!\d)",  # with a country's prefix
    _START + _NO_DATE + r"(?:\(0[1-9]\d{0,4}\)|0[1-9])(?:[ ./-]{0,2}\d){5,12}(?!\d)",  # with an area's prefix
    _START + _NO_DATE + _NO_YEARS + _NO_AMOUNT + r"(?=\d(?:[ .-]?\d){8,14}(?![ .-]?\d))\d{2,4}(?:[ .-]\d{2,4}){2,6}(?!\d)",  # in groups
    r"(?=\d)(?<![\p{L}\d_/#=-]|\d[.,])" + _NO_BOOK + r"(?!\d+000(?!\d))(?:1?[2-9]\d{9}|[6-9]\d{8})(?![\p{L}\d_])",  # without groups
    _START + r"\(\d{2,4}\)[ .-]?\d{3,4}[ .-]?\d{3,4}(?!\d)",
    _START + _NO_DATE + r"(?<=" + PHONE_WORD + r"(?: is| ist| es| est)?[.:]?[ ]{0,2})\d{2,4}(?:[ .-]?\d{2,4}){1,3}(?!\d)"])
MALE_TITLES, FEMALE_TITLES, OTHER_TITLES = "Mr|Herr|Monsieur|Señor|Sr", "Mrs|Ms|Miss|Frau|Madame|Mme|Señora|Sra", "Dr|Prof"
#: Brands and books that look like a name with a title.
NOT_PEOPLE = r"(?!(?:Dr\.? (?:Pepper|Martens|Seuss|Who|Strange)|Mr\.? (?:Clean|Bean|Coffee|Robot)|Mrs\.? (?:Butterworth|Fields))\b)"
TITLES = rf"\b(?:(?:{FEMALE_TITLES}|{MALE_TITLES}|{OTHER_TITLES})\b\.? )+"
#: A capitalised word, without the ending of a possessive.
WORD = r"\p{Lu}(?:[\p{L}\p{M}]|['’-](?=\p{L}{2}))+"
GIVEN = rf"(?:(?:{WORD}|\p{{Lu}}\.(?:-?\p{{Lu}}\.)*|\p{{Lu}}) )*"
PARTICLES = r"(?:(?:von|van|vom|zu|zum|zur|der|den|de|del|la|las|los|du|des|di|da|dos|y) )*"
NAME = NOT_PEOPLE + TITLES + GIVEN + PARTICLES + WORD
ENTITY = "|".join([EMAIL, IPV4, CARD, PHONE, NAME])
#: A cheap test that every text with an entity passes.
HINT = rf"[@0-9]|\b(?:{FEMALE_TITLES}|{MALE_TITLES}|{OTHER_TITLES})\b"

#: Characters that stand in for each other.
ALPHABETS = ["0123456789", "aeiou", "bcdfghjklmnpqrstvwxyz", "áàâäãåæéèêëíìîïóòôöõøœúùûü", "çñßšžčřłń",
             "αβγδεζηθικλμνξοπρστυφχψω", "абвгдежзиклмнопрстуфхцчшщыэюя", "ابتثجحخدذرزسشصضطظعغفقكلمنهوي", "אבגדהוזחטיכלמנסעפצקרשת",
             "कखगघचछजझटठडढतथदधनपफबभमयरलवशषसह", "ािीुूेैोौ", "あいうえおかきくけこさしすせそたちつてとなにぬねの", "アイウエオカキクケコサシスセソタチツテトナニヌネノ",
             "가나다라마바사아자차카타파하", "٠١٢٣٤٥٦٧٨٩", "०१२३४५६७८९"]
#: Stand in for all other letters of a script, by the script's pattern; the last one for those of every script.
OTHER_LETTERS = {r"\p{IsHan}": "安白成大东方高光海和江金林明宁平青山石天文新星云正中", r"[\p{L}\p{M}\p{N}]": "bcdfghjklmnpqrstvwxyz"}
MALE_NAMES = ["Adam", "Bruno", "Carl", "David", "Emil", "Felix", "Hugo", "Ivan", "Jonas", "Leon", "Martin", "Oscar", "Paul", "Simon", "Victor"]
FEMALE_NAMES = ["Alma", "Bianca", "Clara", "Diana", "Emma", "Flora", "Helena", "Irene", "Julia", "Laura", "Marta", "Nina", "Olivia", "Sofia", "Vera"]


def _kind(entity: Column) -> Column:
    return (F.when(entity.contains("@"), "email").when(entity.rlike(rf"^(?:{IPV4})$"), "ipv4")
            .when(entity.rlike(rf"^(?:{NAME})$"), "name").when(entity.rlike(rf"^(?:{CARD})$"), "card").otherwise("phone"))


def _substituted(text: Column, digest: Column, first: int = 1) -> Column:
    """The text with every character from position ``first`` on replaced within its alphabet."""
    def swap(c: Column, i: Column) -> Column:
        draw = F.xxhash64(digest, i)
        out = F.when(i < first - 1, c)
        for test, letters in [*((F.lit(a).contains(c), a) for a in ALPHABETS), *((c.rlike(p), a) for p, a in OTHER_LETTERS.items())]:
            out = out.when(test, F.substring(F.lit(letters), F.pmod(draw, F.lit(len(letters))).cast("int") + 1, 1))
        return out.otherwise(c)
    return F.array_join(F.transform(F.split(text, ""), swap), "")


def _surrogate(key: str) -> Column:
    """Surrogate of the canonical entity ``canon`` of type ``kind`` at its ``attempt``."""
    canon, kind = F.col("canon"), F.col("kind")
    digest = F.sha2(F.concat_ws("|", F.lit(key), kind, canon, F.col("attempt").cast("string")), 256)
    more = F.floor(F.col("attempt") / 4).cast("int")  # names grow where short ones are used up
    at = F.instr(canon, "@")
    email = F.concat(_substituted(canon.substr(F.lit(1), at - 1), digest), F.lit("@"),
                     _substituted(F.regexp_extract(canon, r"@(.*)\.[^.]*$", 1), F.sha2(digest, 256)), F.lit(".example"))
    ipv4 = F.concat_ws(".", *[(F.pmod(F.xxhash64(digest, F.lit(i)), F.lit(254)) + 1).cast("string") for i in range(4)])
    surname = F.initcap(_substituted(F.concat(canon, F.repeat(F.lit("n"), more)), digest))

    def given(names: list[str]) -> Column:
        pick = lambda i: F.element_at(F.array(*map(F.lit, names)), F.pmod(F.xxhash64(digest, i), F.lit(len(names))).cast("int") + 1)
        full = F.array_join(F.transform(F.sequence(F.lit(1), F.size(F.split(canon, " ")) + more), pick), " ")
        return F.when(canon.rlike(r"\p{L}{2}"), full).otherwise(F.regexp_replace(full, r"(\p{Lu})\p{L}+", "$1."))

    gender = F.substring("scope", 1, 1)
    first = F.when(gender == "f", given(FEMALE_NAMES)).when(gender == "m", given(MALE_NAMES)).otherwise(given(MALE_NAMES + FEMALE_NAMES))
    return (F.when(kind == "email", email).when(kind == "ipv4", ipv4).when(kind == "surname", surname).when(kind == "given", first)
            .otherwise(_substituted(canon, digest, 2)))


def _name_parts(names: DataFrame) -> DataFrame:
    """Split each ``entity`` into ``titles``, ``given``, ``particles`` and ``surname``; ``scope`` tells gender and surname."""
    part = lambda i: F.regexp_extract("entity", rf"^({TITLES})({GIVEN})({PARTICLES})({WORD})$", i)
    parts = names.select("entity", *[part(i + 1).alias(n) for i, n in enumerate(["titles", "given", "particles", "surname"])])
    own = F.when(F.col("titles").rlike(rf"\b(?:{FEMALE_TITLES})\b"), "f").when(F.col("titles").rlike(rf"\b(?:{MALE_TITLES})\b"), "m")
    # a doctor of the same name as a Mrs. or Mr. is the same person
    person = Window.partitionBy(F.lower("given"), F.lower("surname"))
    gender = F.coalesce(own, F.min(own).over(person), F.lit("o"))
    return parts.withColumn("scope", F.concat_ws(" ", gender, F.lower("surname")))


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """One surrogate for every distinct ``entity``, all different; returns ``entity`` and ``surrogate``.

    Spellings of one entity (letter case in addresses, separators in numbers)
    share their surrogate, each in its own format. Names with the same surname
    share its surrogate, whatever their titles and given names; ``surname`` and
    ``new_surname`` have both, and are null for all other entities.
    """
    ensure_checkpoint_dir(entities.sparkSession)
    entity = F.col("entity")
    digits = F.regexp_replace(entity, "[^0-9]", "")
    known = (entities.select("entity").filter(entity.isNotNull()).distinct().withColumn("kind", _kind(entity))
             .withColumn("canon", F.when(F.col("kind").isin("phone", "card"), digits).otherwise(F.lower(entity)))).checkpoint()
    others, names = known.filter("kind != 'name'"), _name_parts(known.filter("kind = 'name'"))
    surname, given = F.lower("surname").alias("canon"), F.lower(F.trim("given")).alias("canon")
    table = (others.select("kind", "canon", F.lit("").alias("scope")).union(names.select(F.lit("surname"), surname, F.lit("")))
             .union(names.filter("given != ''").select(F.lit("given"), given, "scope")).distinct()
             .withColumn("attempt", F.lit(0)).withColumn("surrogate", _surrogate(key)).checkpoint())
    while True:
        owners = table.groupBy("kind", "scope", "surrogate").agg(F.min("canon").alias("owner"), F.count("*").alias("n"))
        clash = table.join(owners.filter("n > 1 or lower(surrogate) = owner"), ["kind", "scope", "surrogate"]).filter("canon != owner or n = 1")
        clash = clash.select("kind", "canon", "scope", F.lit(1).alias("again"))
        if clash.isEmpty():
            break
        table = (table.join(clash, ["kind", "canon", "scope"], "left").withColumn("attempt", F.col("attempt") + F.coalesce("again", F.lit(0)))
                 .select("kind", "canon", "scope", "attempt").withColumn("surrogate", _surrogate(key)).checkpoint())
    nth = lambda i: F.length(F.regexp_replace(F.substring(entity, F.lit(1), i), "[^0-9]", ""))
    formatted = F.array_join(F.transform(F.split(entity, ""), lambda c, i: F.when(c.between("0", "9"), F.substring(F.col("surrogate"), nth(i + 1), F.lit(1))).otherwise(c)), "")
    none = F.lit(None).cast("string")
    plain = others.join(table, ["kind", "canon"]).select(
        "entity", F.when(F.col("kind").isin("phone", "card"), formatted).otherwise(F.col("surrogate")).alias("surrogate"), none.alias("surname"), none.alias("new_surname"))
    surnames = table.filter("kind = 'surname'").select("canon", F.col("surrogate").alias("new_surname"))
    firsts = table.filter("kind = 'given'").select("canon", "scope", F.concat("surrogate", F.lit(" ")).alias("new_given"))
    named = names.withColumn("canon", surname).join(surnames, "canon").withColumn("canon", given).join(firsts, ["canon", "scope"], "left")
    return plain.union(named.select("entity", F.concat("titles", F.coalesce("new_given", F.lit("")), "particles", "new_surname"), "surname", "new_surname"))


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """Replace the personal data in ``text``; all other columns and rows stay as they are.

    ``key`` must be kept secret: with it, surrogates can be recomputed from
    guessed entities. A null or empty text stays so. Repeated rows get the same
    surrogates; an empty table gives no rows.
    """
    text = F.col("text")
    found = F.when(text.rlike(HINT), F.regexp_extract_all(text, F.lit(ENTITY), F.lit(0))).otherwise(F.array().cast("array<string>"))
    holds = F.coalesce(text.rlike(HINT) & text.rlike(ENTITY), F.lit(False))
    touched = docs.filter(holds)
    # copies of a text share their row of surrogates, which is found by the text's hash
    mentions = touched.select(F.xxhash64("text").alias("_text"), F.explode(F.array_distinct(found)).alias("entity")).distinct()
    entry = lambda old, new: F.struct(F.col(old).alias("old"), F.col(new).alias("new"))
    swaps = (mentions.join(assign_surrogates(mentions, key), "entity").groupBy("_text")
             .agg(F.map_from_entries(F.concat(F.collect_set(entry("entity", "surrogate")), F.collect_set(F.when(F.col("surname").isNotNull(), entry("surname", "new_surname"))))).alias("_swaps"),
                  F.max(F.col("surname").isNotNull()).alias("_named")))

    def rebuilt(pattern: str) -> Column:
        pieces = F.zip_with(F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
                            lambda a, e: F.concat(a, F.coalesce(F.col("_swaps")[e], e, F.lit(""))))
        return F.array_join(pieces, "")

    # where a name occurs, its surname is replaced without a title too
    rebuilt = F.when(F.col("_named"), rebuilt(rf"{ENTITY}|(?<!\p{{L}}){WORD}")).otherwise(rebuilt(ENTITY))
    done = touched.withColumn("_text", F.xxhash64("text")).join(swaps, "_text").withColumn("text", rebuilt).select(*docs.columns)
    return docs.filter(~holds).union(done)


def documents_with_surrogates(spark: SparkSession, data_dir: str, key: str = "replace this key") -> DataFrame:
    """``documents`` with all personal data replaced."""
    return replace_personal_data(spark.read.parquet(f"{data_dir}/documents.parquet"), key)
