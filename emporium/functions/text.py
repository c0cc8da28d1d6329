"""Text folding and ZIP padding as JVM-side column expressions.

``fold_text`` turns free-text names such as cities into plain lower-case
ASCII: strip surrounding white space, lower-case, apply Unicode compatibility
decomposition (NFKD) and drop every non-ASCII character, so ``'  Sãó  X'``
becomes ``'sao  x'`` and ``'d´oeste'`` becomes ``'d oeste'``.

Spark SQL has no normalisation function, but it ships ICU4J, whose static
``Normalizer.decompose(text, compat=true)`` is NFKD. It is called through
the built-in ``reflect`` expression, so folding never leaves the JVM.
"""

from __future__ import annotations

import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

_ICU_NORMALIZER = "com.ibm.icu.text.Normalizer"


def _python_whitespace() -> list[str]:
    """Characters that Python's ``str.strip()`` removes (a rule, not a list)."""
    return [chr(cp) for cp in range(sys.maxunicode + 1) if chr(cp).isspace()]


def _java_class(chars: list[str]) -> str:
    return "".join(f"\\x{{{ord(c):X}}}" for c in chars)


_WS_CLASS = _java_class(_python_whitespace())
_STRIP_PATTERN = f"^[{_WS_CLASS}]+|[{_WS_CLASS}]+$"
_NON_ASCII = "[^\\x{0}-\\x{7F}]"


def python_fold(value: str | None) -> str | None:
    """The folding rule in plain Python, for checking the Spark expression."""
    if value is None:
        return None
    return (unicodedata.normalize("NFKD", value.strip().lower())
            .encode("ascii", "ignore").decode("ascii"))


def python_strip(col: Column) -> Column:
    """Remove leading and trailing white space as Python's ``str.strip()`` does."""
    return F.regexp_replace(col, _STRIP_PATTERN, "")


def nfkd(col: Column) -> Column:
    """Unicode compatibility decomposition (NFKD); null stays null."""
    decomposed = F.call_function("reflect", F.lit(_ICU_NORMALIZER), F.lit("decompose"),
                                 col, F.lit(True))
    return F.when(col.isNotNull(), decomposed)


def fold_text(col: Column | str) -> Column:
    """Strip, lower-case, NFKD-decompose and drop non-ASCII; null stays null."""
    col = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(nfkd(F.lower(python_strip(col))), _NON_ASCII, "")


def pad_zip(col: Column | str) -> Column:
    """Digits of a ZIP prefix left-padded with '0' to five characters.

    Longer values are kept whole so that a bad six-digit prefix still reaches
    the quality gate. Null stays null. The column must be integral or text.
    """
    col = F.col(col) if isinstance(col, str) else col
    text = col.cast("string")
    return F.when(F.length(text) < 5, F.lpad(text, 5, "0")).otherwise(text)
