"""Detection of PII and secrets in text using Spark's regular expression functions."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from searchperf.llm.documents import evaluate_once

# Common given names that rarely occur as ordinary words, keyed by script and gender.
GIVEN_NAMES = {
    ("Latin", "female"): (
        "Alice Amelia Anna Barbara Camille Carmen Charlotte Claire Elizabeth Emily Emma Hannah Isabel Jane Jennifer "
        "Jessica Julia Karen Katharina Laura Linda Lucía Margaret Maria María Marie Mary Monika Olivia Patricia "
        "Sabine Sarah Sofia Sophie Susan Ursula"
    ).split(),
    ("Latin", "male"): (
        "Andreas Antonio Bob Carlos Charles Daniel David Diego François George Hans Henry Jacques James Javier John "
        "José Joseph Juan Jürgen Klaus Luis Matthew Michael Miguel Nicolas Oliver Paul Peter Philippe Pierre Richard "
        "Robert Stefan Thomas William Wolfgang"
    ).split(),
    (
        "Cyrillic",
        "female",
    ): "Анастасия Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна".split(),
    (
        "Cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей".split(),
    ("Greek", "female"): "Αικατερίνη Βασιλική Δήμητρα Ελένη Ιωάννα Μαρία".split(),
    (
        "Greek",
        "male",
    ): "Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Παναγιώτης".split(),
}
ALL_GIVEN_NAMES = [name for names in GIVEN_NAMES.values() for name in names]

# Honorifics that precede a name.
_TITLES = "Mr Mrs Ms Miss Dr Prof Herr Frau Mme Mlle Monsieur Madame Sr Sra Señor Señora".split()

# API key prefixes of well-known services.
KEY_PREFIX = "AKIA|gh[opsu]_|xox[abp]-|sk[-_](?:live_|test_)?"

_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEX = "[0-9A-Fa-f]{1,4}"

# Entity kinds identifiable by format alone; the first match wins. Quantifiers are bounded to keep matching linear.
_STRUCTURED_PATTERNS_BY_KIND = {
    "email": r"[\p{L}\p{N}][\p{L}\p{M}\p{N}._+-]{0,63}+@(?:[\p{L}\p{N}-]{1,63}\.){1,8}\p{L}{2,24}",
    "ipv4": rf"(?:{_OCTET}\.){{3}}{_OCTET}",
    "ipv6": rf"(?=[A-Fa-f:]{{0,38}}\d)(?:(?:{_HEX}:){{7}}{_HEX}|(?:{_HEX}:){{1,6}}(?::{_HEX}){{1,6}})",
    "card": r"\d{15,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}",
    "ssn": r"\d{3}-\d{2}-\d{4}",
    "phone": (
        r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}"
        r"|\+\d{1,3}(?:[ .-]?\(\d{1,4}\))?(?:[ .-]?\d){7,12}"
    ),
    "iban": r"[A-Z]{2}\d{2} ?[A-Z0-9]{4}(?: ?(?=[A-Z]{0,3}\d)[A-Z0-9]{4}){2,6}(?: ?\d{1,3})?",
}

# Matches an API key with a known prefix, or a value that is assigned to a credential-like name (such as "token" or
# "password") and is either quoted or contains a digit.
_SECRET = (
    rf"(?:{KEY_PREFIX})[\w-]{{16,200}}"
    r"""|(?=[\w+/-]{0,200}[\d"'])(?<=(?i:token|secret|password|passwd|[a-z][_-]key|apikey)["']? ?[=:] ?["']?)"""
    r"[\w+/-]{8,200}"
)

_STRUCTURED_ENTITY = rf"(?<![\p{{L}}\w])(?<!\d\.)(?:{'|'.join([*_STRUCTURED_PATTERNS_BY_KIND.values(), _SECRET])})(?!\w|\.\d)"
_STRUCTURED_ENTITY_PREFILTER = r"[0-9@=:_-]"

_NAME_WORD = r"\p{Lu}(?:['’]\p{Lu})?\p{Ll}[\p{L}\p{M}]{0,30}+(?:-\p{Lu}\p{Ll}{1,30}+)?"
_TITLE = rf"(?:{'|'.join(_TITLES)})\.? "
_PERSON = (
    r"(?=\p{Lu}\p{Ll}{1,12}+\.? \p{Lu})(?<!\p{L})"
    rf"(?:(?:{_TITLE}){{1,3}}+|(?=(?:{'|'.join(ALL_GIVEN_NAMES)}) ))({_NAME_WORD}(?: {_NAME_WORD}){{0,2}})"
)

_MENTION_DELIMITER = "\x00"


def find_mentions(texts: DataFrame) -> DataFrame:
    """Extract entity mentions from (doc_id, text) rows as (doc_id, start, mention, kind, value).

    `start` is a UTF-8 byte offset. `value` is normalised, so mentions of the same entity match regardless of case and
    separators. Person names are detected by a title or a known given name, after which every occurrence of any word
    of the name in that document counts as a mention.
    """
    # Wrap mentions in delimiters so that they end up at odd indices after splitting. Delimiters already in the text
    # are replaced with another single byte to preserve offsets.
    delimited = _delimit_mentions(
        F.replace("text", F.lit(_MENTION_DELIMITER), F.lit("\x01"))
    )
    parts = texts.select(
        "doc_id", F.posexplode(_split_if_delimited(delimited)).alias("number", "part")
    )
    mention = F.when(F.col("number") % 2 == 1, F.col("part"))
    parts = parts.select(
        "doc_id",
        "number",
        F.octet_length("part").alias("size"),
        mention.alias("mention"),
    )
    start = F.sum("size").over(Window.partitionBy("doc_id").orderBy("number")) - F.col(
        "size"
    )
    mentions = parts.select(
        "doc_id", start.cast("int").alias("start"), "mention"
    ).filter("mention IS NOT NULL")
    return mentions.withColumn("kind", _classify_mention(F.col("mention"))).withColumn(
        "value", _normalize_mention(F.col("mention"))
    )


def _delimit_mentions(text: Column) -> Column:
    """Wrap each mention in delimiters. Return null if cheap prefilters rule out mentions, as they do for most texts."""

    def add_delimiters(col: Column, names: Column) -> Column:
        replacement = f"{_MENTION_DELIMITER}$0{_MENTION_DELIMITER}"
        name_words = F.array_distinct(F.split(F.array_join(names, " "), " "))
        longest_first = F.array_join(F.sort_array(name_words, asc=False), "|")
        pattern = F.concat(
            F.lit(rf"{_STRUCTURED_ENTITY}|(?=\p{{Lu}})(?<!\p{{L}})(?iu:"),
            longest_first,
            F.lit(r")(?!\p{L})"),
        )
        passes_prefilter = col.rlike(_STRUCTURED_ENTITY_PREFILTER) | col.contains(
            "AKIA"
        )
        return F.when(
            F.size(names) > 0, F.regexp_replace(col, pattern, F.lit(replacement))
        ).when(passes_prefilter, F.regexp_replace(col, _STRUCTURED_ENTITY, replacement))

    return evaluate_once(
        text,
        lambda col: add_delimiters(col, F.regexp_extract_all(col, F.lit(_PERSON), 1)),
    )


def _split_if_delimited(text: Column) -> Column:
    return evaluate_once(
        text,
        lambda col: F.when(
            col.contains(_MENTION_DELIMITER), F.split(col, _MENTION_DELIMITER)
        ),
    )


def _classify_mention(mention: Column) -> Column:
    cases = [
        *(
            (mention.rlike(f"^(?:{pattern})$"), kind)
            for kind, pattern in _STRUCTURED_PATTERNS_BY_KIND.items()
        ),
        (
            F.lower(mention).isin([name.lower() for name in ALL_GIVEN_NAMES]),
            "given_name",
        ),
        (mention.rlike(rf"^(?!{KEY_PREFIX})\p{{Lu}}[\p{{L}}\p{{M}}'’-]*$"), "name"),
    ]
    return reduce(
        lambda acc, case: acc.when(*case), cases[1:], F.when(*cases[0])
    ).otherwise("secret")


def _normalize_mention(mention: Column) -> Column:
    kind = F.col("kind")
    stripped = F.regexp_replace(mention, "[^0-9A-Z+]", "")
    return (
        F.when(kind.isin("card", "ssn", "phone", "iban"), stripped)
        .when(kind == "secret", mention)
        .otherwise(F.lower(mention))
    )
