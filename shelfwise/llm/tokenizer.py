"""A byte-level BPE tokenizer of the ``tokenizers`` library, applied to Arrow arrays.

Token ids travel as byte strings of little-endian unsigned 32-bit integers, which a trainer reads
with ``numpy.frombuffer``.

An *anchor* is a place where ASCII white space follows a character that is not white space. The
byte-level split pattern never matches or looks across one, so the ids of a text are those of the
pieces between its anchors. All reuse of encodings rests on this.
"""

import json
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from shelfwise.llm.batches import pack_binary, unpack_binary

TOKEN_ID_DTYPE = np.dtype("<u4")

REMEMBERED_BYTES = 24 << 20
_PIECES_PER_TEXT = 64
_TEXTS_PER_CALL = 256
# The white space beyond ASCII, as the number that the UTF-8 bytes of each character spell.
_MULTIBYTE_SPACES = [
    int.from_bytes(chr(c).encode()) for c in range(0x80, 0x3001) if chr(c).isspace()
]


def tokenizer_path(name: str = "byte_bpe_50k.json", folder: str | None = None) -> str:
    """A file in the given folder, or else in the one that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def find_anchors(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sorted places in unpacked texts that are an anchor, or the start or end of a text."""
    is_space = (data == 0x20) | (data - 0x09 <= 0x0D - 0x09)
    is_anchor = np.zeros(len(data) + 1, bool)
    is_anchor[1:-1] = is_space[1:] & ~is_space[:-1]
    doubtful = np.flatnonzero(is_anchor[1:] & (data > 0x7F))
    last_three = data.take(
        doubtful[:, None] - np.arange(3), mode="wrap"
    ) @ 256 ** np.arange(3)
    is_wide = np.isin(last_three, _MULTIBYTE_SPACES) | np.isin(
        last_three & 0xFFFF, _MULTIBYTE_SPACES
    )
    is_anchor[doubtful[is_wide] + 1] = False
    is_anchor[offsets] = True
    return np.flatnonzero(is_anchor)


class ByteBpe:
    """Encodes as ``encode(text, add_special_tokens=False)`` does, without truncation or padding.

    The file is read where the object is made. Each copy remembers a bounded number of the pieces
    that it has encoded, because most pieces of any text are common words.
    """

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        _validate_tokenizer_settings(json.loads(self._tokenizer.to_str()))
        self._spellings = _spellings(self._tokenizer)
        self.token_bytes = pc.binary_length(self._spellings).to_numpy()
        self._pieces = self._piece_ids = pa.array([], pa.binary())
        self._uses = np.zeros(0, np.int64)

    def encode(self, texts: pa.Array) -> pa.BinaryArray:
        """The ids of each text. The library sees only the pieces that are not remembered."""
        data, offsets = unpack_binary(texts)
        cuts = find_anchors(data, offsets)
        pieces = pack_binary(data, cuts).dictionary_encode()
        ids, id_offsets = unpack_binary(
            self._recall(pieces.dictionary).take(pieces.indices)
        )
        return pack_binary(ids, id_offsets[cuts.searchsorted(offsets)])

    def encode_afresh(self, texts: pa.Array) -> pa.BinaryArray:
        """The ids of each text, straight from the library."""
        # A task has one core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        ids, offsets = [], [0]
        for start in range(0, len(texts), _TEXTS_PER_CALL):
            lot = (
                texts[start : start + _TEXTS_PER_CALL]
                .cast(pa.string())
                .to_numpy(False)
                .tolist()
            )
            for encoding in self._tokenizer.encode_batch_fast(
                lot, add_special_tokens=False
            ):
                ids += encoding.ids
                offsets.append(len(ids))
        return pack_binary(np.array(ids, TOKEN_ID_DTYPE), np.array(offsets))

    def decode(self, token_ids: pa.Array) -> pa.StringArray:
        """The texts, special tokens included. Unknown ids vanish; broken UTF-8 becomes U+FFFD."""
        ids, offsets = unpack_ids(token_ids)
        data, ends = unpack_binary(
            self._spellings.take(ids.clip(max=len(self._spellings) - 1))
        )
        texts = pack_binary(data, ends[offsets]).to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    def _recall(self, distinct: pa.BinaryArray) -> pa.BinaryArray:
        """The ids of distinct pieces, which are all remembered afterwards if there is room."""
        # Hashing the few pieces at hand and passing over the many remembered is the faster way.
        found_at = pc.index_in(self._pieces, distinct).fill_null(-1).to_numpy()
        places = np.full(len(distinct), -1)
        places[found_at[found_at >= 0]] = np.flatnonzero(found_at >= 0)
        new = distinct.filter(places < 0)
        places[places < 0] = len(self._pieces) + np.arange(len(new))
        pieces = pa.concat_arrays([self._pieces, new])
        ids = pa.concat_arrays([self._piece_ids, self._encode_pieces(new)])
        uses = np.append(self._uses + (found_at >= 0), np.ones(len(new), np.int64))
        result = ids.take(places)
        while pieces.nbytes + ids.nbytes > REMEMBERED_BYTES:
            stays = uses > 1
            pieces = pieces.filter(stays)
            ids = ids.filter(stays)
            uses = uses[stays] // 2
        self._pieces, self._piece_ids, self._uses = pieces, ids, uses
        return result

    def _encode_pieces(self, pieces: pa.BinaryArray) -> pa.BinaryArray:
        """``encode_afresh`` at twice the speed: pieces that meet in an anchor go in as one text."""
        data, offsets = unpack_binary(pieces)
        is_cut = ~np.isin(offsets, find_anchors(data, offsets[:0]))
        is_cut[::_PIECES_PER_TEXT] = True
        ids, _ = unpack_ids(self.encode_afresh(pack_binary(data, offsets[is_cut])))
        return pack_binary(
            ids, self.token_bytes[ids].cumsum().searchsorted(offsets, "right")
        )


def unpack_ids(token_ids: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all rows in one array, and the offsets at which the rows begin and end."""
    data, offsets = unpack_binary(token_ids)
    if (offsets % TOKEN_ID_DTYPE.itemsize).any():
        raise ValueError("token ids must take four bytes each")
    return data.view(TOKEN_ID_DTYPE), offsets // TOKEN_ID_DTYPE.itemsize


def _validate_tokenizer_settings(settings: dict) -> None:
    splitter = settings["pre_tokenizer"] or {}
    model = settings["model"]
    is_byte_bpe = model["type"] == "BPE" and splitter.get("type") == "ByteLevel"
    spans_space = any(
        token["lstrip"]
        or token["rstrip"]
        or token["content"].split() != [token["content"]]
        for token in settings["added_tokens"]
    )
    alters_text = (
        settings["normalizer"]
        or splitter.get("add_prefix_space")
        or model.get("dropout")
    )
    if not is_byte_bpe or not splitter["use_regex"] or alters_text or spans_space:
        raise ValueError(
            "only byte-level BPE that splits the text as it is can be used"
        )


def _spellings(tokenizer: Tokenizer) -> pa.BinaryArray:
    """The bytes of each id, and last an empty value for all ids beyond."""
    # Printable bytes stand for themselves; the others, in order, for the characters from U+0100.
    alphabet = sorted(map(ord, ByteLevel.alphabet()))
    unprintable = sorted(set(range(256)) - set(alphabet))
    to_bytes = dict(zip(alphabet[-len(unprintable) :], unprintable, strict=True))
    spelled = {
        i: t.content.encode() for i, t in tokenizer.get_added_tokens_decoder().items()
    }
    for token, i in tokenizer.get_vocab().items():
        if i not in spelled:
            spelled[i] = token.translate(to_bytes).encode("latin-1")
    return pa.array([spelled.get(i, b"") for i in range(max(spelled) + 2)], pa.binary())
