"""Unicode script lookup and tokenization of texts into runs of same-script letters."""

from __future__ import annotations

import sys
import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The main Unicode blocks of each script, as inclusive code point ranges.
SCRIPT_RANGES = {
    "Latin": [(0x41, 0x2FF), (0x1E00, 0x1EFF), (0xA720, 0xA7FF), (0xFB00, 0xFB06)],
    "Greek": [(0x370, 0x3FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x400, 0x52F)],
    "Armenian": [(0x530, 0x58F)],
    "Hebrew": [(0x590, 0x5FF)],
    "Arabic": [(0x600, 0x6FF), (0x750, 0x77F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x900, 0x97F)],
    "Bengali": [(0x980, 0x9FF)],
    "Gurmukhi": [(0xA00, 0xA7F)],
    "Gujarati": [(0xA80, 0xAFF)],
    "Oriya": [(0xB00, 0xB7F)],
    "Tamil": [(0xB80, 0xBFF)],
    "Telugu": [(0xC00, 0xC7F)],
    "Kannada": [(0xC80, 0xCFF)],
    "Malayalam": [(0xD00, 0xD7F)],
    "Sinhala": [(0xD80, 0xDFF)],
    "Thai": [(0xE00, 0xE7F)],
    "Lao": [(0xE80, 0xEFF)],
    "Tibetan": [(0xF00, 0xFFF)],
    "Myanmar": [(0x1000, 0x109F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Khmer": [(0x1780, 0x17FF)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3005, 0x3007), (0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}
# Script id 0 is reserved for non-letters, and the last id for letters outside the ranges above.
N_SCRIPTS = len(SCRIPT_RANGES) + 2
_COMBINING_MARK = 255


class ScriptWords(NamedTuple):
    """Word ``i`` is ``codes[starts[i]:ends[i]]``, and text ``j`` begins at ``text_starts[j]``."""

    codes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    scripts: np.ndarray
    bounds: np.ndarray
    text_starts: np.ndarray


def build_script_table() -> np.ndarray:
    """Build a lookup table from code point to script id."""
    categories = np.array(
        [
            unicodedata.category(chr(code_point))[0]
            for code_point in range(sys.maxunicode + 1)
        ]
    )
    table = np.full(len(categories), N_SCRIPTS - 1, np.uint8)
    for script_id, blocks in enumerate(SCRIPT_RANGES.values(), start=1):
        for first, last in blocks:
            table[first : last + 1] = script_id
    table[categories != "L"] = 0
    table[categories == "M"] = _COMBINING_MARK
    return table


def split_script_words(texts: pa.Array, script_table: np.ndarray) -> ScriptWords:
    """Split texts into lowercase words. Combining marks take the preceding character's script."""
    lowercased = pc.utf8_lower(texts).fill_null("").to_pylist()
    code_points = np.frombuffer(
        " ".join(["", *lowercased, ""]).encode("utf-32-le"), "<u4"
    )
    scripts = script_table.take(code_points)
    mark_indices = np.flatnonzero(scripts == _COMBINING_MARK)
    scripts[mark_indices] = scripts[
        np.maximum.accumulate(
            (mark_indices - 1) * (scripts[mark_indices - 1] != _COMBINING_MARK)
        )
    ]
    run_boundaries = np.flatnonzero(scripts[1:] != scripts[:-1]) + 1
    is_word = scripts[run_boundaries[:-1]] > 0
    starts = run_boundaries[:-1][is_word]
    ends = run_boundaries[1:][is_word]
    text_starts = np.cumsum([1, *(len(text) + 1 for text in lowercased)])
    word_offsets = np.searchsorted(starts, text_starts)
    return ScriptWords(
        code_points, starts, ends, scripts[starts], word_offsets, text_starts
    )
