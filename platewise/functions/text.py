"""Text rules: keyword intent of a question."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Keywords in the order they are tried; the first one found decides the intent.
INTENT_KEYWORDS = ["best", "cheap", "city", "popular"]
HELP_INTENT = "help"
HELP_TEXT = "Try: best / cheap / popular"


def question_intent(text: Column) -> Column:
    """First keyword contained in the lower-cased text, else 'help'; null or empty text gives null.

    No trimming: accents and full-width letters are different characters, so
    'Bést' is help, while 'electricity' contains 'city'.
    """
    lowered = F.lower(text)
    intent = F.lit(HELP_INTENT)
    for keyword in reversed(INTENT_KEYWORDS):
        intent = F.when(lowered.contains(keyword), F.lit(keyword)).otherwise(intent)
    return F.when(text.isNotNull() & (text != ""), intent)
