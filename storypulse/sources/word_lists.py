"""Word lists for a study, read from user-supplied tables with small English defaults as a fallback."""

import logging
import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from storypulse.operators.reshape import create_local_dataframe
from storypulse.operators.terms import english_stop_words
from storypulse.sources import files, schemas
from storypulse.sources.tables import Tables

WORD_LISTS = ("lexicon", "modifiers", "gazetteer", "stopwords", "topic_labels")

# Common English sentiment words by valence, on a scale from -4 to 4. Inflected forms of the verbs also match.
_VERBS_BY_VALENCE = {
    3.0: "love adore cherish delight",
    2.0: "enjoy laugh smile hope celebrate comfort trust admire thank bless heal inspire",
    -2.0: "fear fail suffer struggle blame dread mourn grieve resent",
    -3.0: "hate kill die abuse destroy betray",
}
_WORDS_BY_VALENCE = {
    3.0: "wonderful amazing beautiful great excellent best happy happiness joy joyful lovely perfect brilliant",
    2.0: "good nice glad proud grateful thankful kind kindness brave gentle hopeful peace peaceful lucky sweet fun "
    "friend safe strong better success :) :-) :d <3",
    1.0: "fine okay calm warm",
    -1.0: "hard tired difficult nervous",
    -2.0: "bad sad angry afraid scared lonely ashamed worried bitter guilty sick pain painful hurt grief cry cried "
    "crying lost loss broken poor wrong worse ugly :( :-(",
    -3.0: "terrible awful horrible worst miserable cruel hopeless terrified tragic dead death war",
}

# Words that boost, dampen or negate the sentiment of a following word.
_MODIFIERS = {
    "booster": "very really so extremely incredibly absolutely completely totally truly deeply especially",
    "dampener": "slightly somewhat barely hardly almost partly",
    "negator": "not no never neither nor without cannot can't don't doesn't didn't isn't aren't wasn't weren't won't "
    "wouldn't couldn't shouldn't",
}

_log = logging.getLogger(__name__)


def _inflect_verb(verb: str) -> list[str]:
    stem = verb.removesuffix("e")
    return [
        verb,
        verb + ("es" if verb.endswith("s") else "s"),
        f"{stem}ed",
        re.sub("i$", "y", stem) + "ing",
    ]


def _get_built_in_rows(name: str) -> list[tuple]:
    if name == "lexicon":
        verb_valences = {
            form: valence
            for valence, verbs in _VERBS_BY_VALENCE.items()
            for verb in verbs.split()
            for form in _inflect_verb(verb)
        }
        return list(
            (
                verb_valences
                | {
                    word: valence
                    for valence, words in _WORDS_BY_VALENCE.items()
                    for word in words.split()
                }
            ).items()
        )
    if name == "modifiers":
        kind_by_word = {
            word: kind for kind, words in _MODIFIERS.items() for word in words.split()
        }
        return list(
            (
                kind_by_word
                | {word.replace("'", "’"): kind for word, kind in kind_by_word.items()}
            ).items()
        )
    return []


@dataclass(frozen=True)
class WordLists:
    """Loader for the ``WORD_LISTS`` tables. A ``<name>.parquet`` table in ``folder`` overrides the built-in list.

    The defaults are a small sentiment lexicon, its modifiers and English stop words. The default gazetteer and topic
    labels are empty, so entity types come from cue words alone and topics are named ``topic_0`` and so on.
    """

    spark: SparkSession
    folder: str | None = None

    def __post_init__(self) -> None:
        if self.folder is not None:
            files.require_input(self.spark, self.folder)

    def supplied(self) -> dict[str, str]:
        """Return the path of each user-supplied word list, keyed by name."""
        paths = {
            name: Tables(self.spark, self.folder).location(name)
            for name in WORD_LISTS
            if self.folder
        }
        return {
            name: path for name, path in paths.items() if files.exists(self.spark, path)
        }

    def __getitem__(self, name: str) -> DataFrame:
        if name in self.supplied():
            return Tables(self.spark, self.folder).checked(name)
        _log.info("Using the built-in %s.", name)
        if name == "stopwords":
            return english_stop_words(self.spark)
        return create_local_dataframe(
            self.spark,
            _get_built_in_rows(name),
            schemas.SCHEMAS_BY_TABLE[name].simpleString(),
        )
