"""Map Unicode code points to their script (writing system)."""

import sys
import unicodedata

import numpy as np

from halfstar.llm.arrays import mark_run_starts

# The Unicode blocks containing each script's letters, as inclusive code point ranges.
SCRIPT_RANGES = {
    "Latin": ((0x0041, 0x02FF), (0x1E00, 0x1EFF), (0xA720, 0xA7FF), (0xFF21, 0xFF5A)),
    "Greek": ((0x0370, 0x03FF), (0x1F00, 0x1FFF)),
    "Cyrillic": ((0x0400, 0x052F), (0xA640, 0xA69F)),
    "Armenian": ((0x0530, 0x058F),),
    "Hebrew": ((0x0590, 0x05FF),),
    "Arabic": ((0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)),
    "Devanagari": ((0x0900, 0x097F),),
    "Bengali": ((0x0980, 0x09FF),),
    "Gurmukhi": ((0x0A00, 0x0A7F),),
    "Gujarati": ((0x0A80, 0x0AFF),),
    "Oriya": ((0x0B00, 0x0B7F),),
    "Tamil": ((0x0B80, 0x0BFF),),
    "Telugu": ((0x0C00, 0x0C7F),),
    "Kannada": ((0x0C80, 0x0CFF),),
    "Malayalam": ((0x0D00, 0x0D7F),),
    "Sinhala": ((0x0D80, 0x0DFF),),
    "Thai": ((0x0E00, 0x0E7F),),
    "Lao": ((0x0E80, 0x0EFF),),
    "Tibetan": ((0x0F00, 0x0FFF),),
    "Myanmar": ((0x1000, 0x109F),),
    "Georgian": ((0x10A0, 0x10FF), (0x2D00, 0x2D2F)),
    "Hangul": ((0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)),
    "Ethiopic": ((0x1200, 0x139F),),
    "Khmer": ((0x1780, 0x17FF),),
    "Kana": ((0x3040, 0x30FF), (0xFF66, 0xFF9F)),
    "Han": ((0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)),
}

NO_LETTER = 0
SCRIPTS = ("no letter", "other", *SCRIPT_RANGES)

# Sentinel for characters that inherit the script of the preceding character.
_INHERITED = len(SCRIPTS)
# The zero-width non-joiner and joiner, which control shaping in Persian and Indic words.
_JOINERS = [0x200C, 0x200D]
# All combining marks are in the first two planes or among the variation selectors.
_MARK_RANGES = ((0x0300, 0x1FFFF), (0xE0100, 0xE01EF))


def build_script_table() -> np.ndarray:
    """Build the lookup table for :func:`lookup_scripts`. Call this once per task."""
    table = np.full(sys.maxunicode + 1, SCRIPTS.index("other"), np.uint8)
    for script, ranges in SCRIPT_RANGES.items():
        for first, last in ranges:
            table[first : last + 1] = SCRIPTS.index(script)
    table[~np.strings.isalpha(np.arange(len(table), dtype=np.uint32).view("U1"))] = (
        NO_LETTER
    )
    code_points = (
        code for first, last in _MARK_RANGES for code in range(first, last + 1)
    )
    marks = [code for code in code_points if unicodedata.category(chr(code))[0] == "M"]
    table[marks + _JOINERS] = _INHERITED
    return table


def lookup_scripts(code_points: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Return each character's index in ``SCRIPTS``. Combining marks inherit their base letter's."""
    scripts = table[code_points]
    mark_indices = np.flatnonzero(scripts == _INHERITED)
    is_run_start = mark_run_starts(mark_indices - np.arange(len(mark_indices)))
    base_indices = mark_indices[is_run_start][np.cumsum(is_run_start) - 1] - 1
    scripts[mark_indices] = np.where(base_indices < 0, NO_LETTER, scripts[base_indices])
    return scripts
