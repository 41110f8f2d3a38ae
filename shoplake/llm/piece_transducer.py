r"""The byte-level BPE pre-tokenization regex, compiled into a finite-state transducer.

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

The transducer consumes character classes. Detecting the start of a piece (pre-token) can require one
character of lookahead, so each transition emits 1 if the *previous* character starts a piece.
"""

from enum import Enum, IntEnum, auto

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

from shoplake.llm.state_maps import running_counts

# Separator byte that never occurs in UTF-8. It ends the preceding text and forms its own piece.
BREAK = b"\xff"


class _CharClass(IntEnum):
    BREAK = 0
    LETTER = auto()
    NUMBER = auto()
    OTHER = auto()
    SPACE = auto()
    WHITE = auto()
    APOSTROPHE = auto()
    S_T_M_D = auto()
    R_V = auto()
    E = auto()
    L = auto()


class _PieceState(Enum):
    """The parsing mode for the current piece."""

    CLOSED = auto()
    LETTERS = auto()
    NUMBERS = auto()
    OTHERS = auto()
    ENDS_IN_SPACE = auto()
    ENDS_IN_WHITE = auto()
    APOSTROPHE = auto()
    AWAITS_E = auto()
    AWAITS_L = auto()


_SPECIAL_CHAR_CLASSES = {
    " ": _CharClass.SPACE,
    "'": _CharClass.APOSTROPHE,
    **dict.fromkeys("stmd", _CharClass.S_T_M_D),
    **dict.fromkeys("rv", _CharClass.R_V),
    "e": _CharClass.E,
    "l": _CharClass.L,
}
_RUN_MODE_BY_CHAR_CLASS = {
    _CharClass.BREAK: _PieceState.CLOSED,
    _CharClass.NUMBER: _PieceState.NUMBERS,
    _CharClass.OTHER: _PieceState.OTHERS,
    _CharClass.APOSTROPHE: _PieceState.OTHERS,
    _CharClass.SPACE: _PieceState.ENDS_IN_SPACE,
    _CharClass.WHITE: _PieceState.ENDS_IN_WHITE,
}
_CONTRACTION_TRANSITIONS = {
    (_PieceState.APOSTROPHE, _CharClass.S_T_M_D): _PieceState.CLOSED,
    (_PieceState.APOSTROPHE, _CharClass.R_V): _PieceState.AWAITS_E,
    (_PieceState.APOSTROPHE, _CharClass.L): _PieceState.AWAITS_L,
    (_PieceState.AWAITS_E, _CharClass.E): _PieceState.CLOSED,
    (_PieceState.AWAITS_L, _CharClass.L): _PieceState.CLOSED,
}
_WHITESPACE_MODES = (_PieceState.ENDS_IN_SPACE, _PieceState.ENDS_IN_WHITE)
_UNCLASSIFIED = len(_CharClass)
_NUM_CODE_POINTS = 0x110000


class PieceTransducer:
    """Finds piece boundaries. A state is (mode, whether the last character tentatively starts a piece)."""

    def __init__(self):
        states = [
            (mode, is_start) for mode in _PieceState for is_start in (False, True)
        ]
        self._targets = np.empty((len(states), len(_CharClass)), np.int64)
        self._emitted = np.empty((len(states), len(_CharClass)), np.int8)
        for state_id, (mode, prev_is_start) in enumerate(states):
            for char_class in _CharClass:
                next_mode, is_start, split_before_prev = _read(mode, char_class)
                self._targets[state_id, char_class] = states.index(
                    (next_mode, is_start)
                )
                self._emitted[state_id, char_class] = prev_is_start or split_before_prev
        self._classes = np.full(_NUM_CODE_POINTS, _UNCLASSIFIED, np.uint8)
        self._byte_classes = np.full(256, _UNCLASSIFIED, np.uint8)
        self._byte_classes[:128] = self._classify(np.arange(128))
        self._byte_classes[BREAK[0]] = _CharClass.BREAK

    def piece_starts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of the bytes that start a piece in `BREAK`-separated UTF-8 text."""
        is_char_start = data & 0xC0 != 0x80
        char_classes = np.append(
            self._byte_classes[data[is_char_start]], np.uint8(_CharClass.BREAK)
        )
        non_ascii = data[(data > 127) & (data != BREAK[0])].tobytes().decode()
        code_points = np.frombuffer(non_ascii.encode("utf-32-le"), "<u4")
        char_classes[char_classes == _UNCLASSIFIED] = self._classify(code_points)
        is_piece_start = np.zeros(len(data), bool)
        is_piece_start[is_char_start] = np.diff(running_counts(self, char_classes))
        return is_piece_start

    def step(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the next state and emitted count for each (state, character class) pair."""
        transitions = states * len(_CharClass) + symbols
        return self._targets.take(transitions), self._emitted.take(transitions)

    def keep_only(self, state: int) -> int:
        """Return `state` unchanged, since this transducer never renumbers its states."""
        return state

    def _classify(self, code_points: np.ndarray) -> np.ndarray:
        for code_point in np.unique(
            code_points[self._classes[code_points] == _UNCLASSIFIED]
        ):
            self._classes[code_point] = _classify_char(chr(code_point))
        return self._classes[code_points]


def _read(mode: _PieceState, char_class: _CharClass) -> tuple[_PieceState, bool, bool]:
    """Return (next mode, whether this character starts a piece, whether the previous one now does)."""
    if (mode, char_class) in _CONTRACTION_TRANSITIONS:
        return _CONTRACTION_TRANSITIONS[mode, char_class], False, False
    if mode in (_PieceState.AWAITS_E, _PieceState.AWAITS_L):
        return *_read(_PieceState.LETTERS, char_class)[:2], True
    if mode is _PieceState.APOSTROPHE:
        return _read(_PieceState.OTHERS, char_class)
    run_mode = _RUN_MODE_BY_CHAR_CLASS.get(char_class, _PieceState.LETTERS)
    if char_class is _CharClass.BREAK:
        return run_mode, True, False
    if run_mode in _WHITESPACE_MODES:
        return run_mode, mode not in _WHITESPACE_MODES, False
    is_start = mode not in (run_mode, _PieceState.ENDS_IN_SPACE)
    starts_contraction = is_start and char_class is _CharClass.APOSTROPHE
    return (
        _PieceState.APOSTROPHE if starts_contraction else run_mode,
        is_start,
        mode in _WHITESPACE_MODES,
    )


def _classify_char(char: str) -> _CharClass:
    """Classify a character using the tokenizer library, whose Unicode version may differ from Python's."""
    if char in _SPECIAL_CHAR_CLASSES:
        return _SPECIAL_CHAR_CLASSES[char]
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    for probe, char_class in (
        ("a", _CharClass.LETTER),
        ("1", _CharClass.NUMBER),
        ("\n", _CharClass.WHITE),
    ):
        if len(pre_tokenizer.pre_tokenize_str(probe + char)) == 1:
            return char_class
    return _CharClass.OTHER
