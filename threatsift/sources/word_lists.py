"""Seed data for the keyword, lexicon and stop word tables."""

from __future__ import annotations

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threatsift.functions.sentiment import BOOSTER_INCREMENT, NEGATION_FACTOR
from threatsift.sources.tables import SCHEMAS

# Keywords used to filter messages when no custom watch list is provided.
DEFAULT_KEYWORDS = (
    "hack carding malware exploit cracking vulnerability breach ransomware zero-day threat"
).split()

# Security-specific valences that override the base lexicon during collection.
SECURITY_TERMS = {
    "vulnerability": 2.0,
    "exploit": -3.0,
    "patch": 2.0,
    "hack": -2.0,
    "secure": 3.0,
    "breach": -4.0,
    "protect": 3.0,
    "malware": -3.0,
    "ransomware": -4.0,
    "encryption": 2.0,
    "backdoor": -3.0,
    "firewall": 2.0,
    "phishing": -3.0,
    "authentication": 2.0,
    "threat": -2.0,
    "zero-day": -4.0,
    "security": 1.0,
    "attack": -2.0,
    "defense": 2.0,
    "compromise": -3.0,
}

# VADER's intensifiers, dampeners and negators, which its lexicon file does not include.
# Contractions with "n't" are handled by a separate negation rule.
_INTENSIFIERS = """
    absolutely amazingly awfully completely considerably decidedly deeply effing enormously
    entirely especially exceptionally extremely fabulously flippin flipping frickin fricking
    friggin frigging fucking fully greatly hella highly hugely incredibly intensely majorly more
    most particularly purely quite really remarkably so substantially thoroughly totally
    tremendously uber unbelievably unusually utterly very
""".split()
_DAMPENERS = """
    almost barely hardly kind-of kinda kindof less little marginally occasionally partly scarcely
    slightly somewhat sort-of sorta sortof
""".split()
_NEGATORS = """
    aint arent cannot cant couldnt darent despite didnt doesnt dont hadnt hasnt havent isnt mightnt
    mustnt neednt neither never none nope nor not nothing nowhere oughtnt rarely seldom shant
    shouldnt uh-uh uhuh wasnt werent without wont wouldnt
""".split()
_DAMPENER_PHRASES = ("just enough", "sort of")
# VADER's idioms and the valence each assigns to a word within or immediately after it.
_IDIOMS = {
    "the shit": 3.0,
    "the bomb": 3.0,
    "bad ass": 1.5,
    "yeah right": -2.0,
    "cut the mustard": 2.0,
    "kiss of death": -1.5,
    "hand to mouth": -2.0,
}


def read_vader_lexicon(spark: SparkSession, path: str) -> DataFrame:
    """Build the lexicon table from a tab-separated VADER lexicon file and the built-in terms.

    Duplicate tokens in the file are resolved by keeping the last occurrence.
    """
    lines_df = spark.read.text(path).selectExpr(
        r"split(value, '\t') AS fields",
        "struct(_metadata.file_block_start, monotonically_increasing_id()) AS place",
    )
    entries_df = lines_df.selectExpr(
        "fields[0] AS token", "try_cast(get(fields, 1) AS DOUBLE) AS valence", "place"
    )
    base_df = (
        entries_df.dropna()
        .groupBy("token")
        .agg(F.expr("'base' AS kind"), F.expr("max_by(valence, place) AS valence"))
    )
    builtin_entries = [
        *((token, "security", valence) for token, valence in SECURITY_TERMS.items()),
        *((token, "booster", BOOSTER_INCREMENT) for token in _INTENSIFIERS),
        *((token, "booster", -BOOSTER_INCREMENT) for token in _DAMPENERS),
        *((token, "negator", NEGATION_FACTOR) for token in _NEGATORS),
        *((phrase, "softener", -BOOSTER_INCREMENT) for phrase in _DAMPENER_PHRASES),
        *((phrase, "idiom", valence) for phrase, valence in _IDIOMS.items()),
    ]
    return base_df.union(spark.createDataFrame(builtin_entries, SCHEMAS["lexicon"]))


def english_stop_words(spark: SparkSession) -> DataFrame:
    """Return Spark's default English stop words as a stop word table."""
    words = StopWordsRemover.loadDefaultStopWords("english")
    return spark.createDataFrame([(word,) for word in words], SCHEMAS["stop_words"])
