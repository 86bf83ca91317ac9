"""Text encoders for passage and keyword embeddings.

An encoder has a ``name`` (stored with every vector), a ``width`` and
``encode(texts) -> ndarray``.  Encoders are built on the workers from a
picklable factory, once per Python worker, and applied to Arrow batches.

* :class:`HashingEncoder` -- offline: counts of the passage's words hashed
  into ``width`` buckets by MD5, then L2-normalized.  It needs no model files
  and is what tests and air-gapped runs use.
* :class:`SentenceTransformerEncoder` -- a sentence-transformers model, imported
  only when first used on a worker.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle

# Words of two or more word characters, as the keyword gate tokenizes them.
_WORD = re.compile(r"\w{2,}")


class HashingEncoder:
    def __init__(self, width: int = 16, stop_words: Iterable[str] = (), name: str | None = None):
        self.width = int(width)
        self.stop_words = frozenset(stop_words)
        self.name = name or f"hashed-words-{self.width}"

    def _bucket(self, token: str) -> int:
        return int(hashlib.md5(token.encode("utf-8")).hexdigest()[:8], 16) % self.width

    def encode(self, texts: Sequence[str]) -> np.ndarray:
        out = np.zeros((len(texts), self.width), dtype=np.float32)
        for i, text in enumerate(texts):
            for token in _WORD.findall((text or "").lower()):
                if token not in self.stop_words:
                    out[i, self._bucket(token)] += 1.0
        norms = np.linalg.norm(out, axis=1, keepdims=True)
        np.divide(out, norms, out=out, where=norms > 0)
        return out


class SentenceTransformerEncoder:
    def __init__(self, model_name: str = "all-MiniLM-L6-v2", batch_size: int = 64):
        self.name = model_name
        self.batch_size = batch_size
        self._model = None
        self.width = None

    def encode(self, texts: Sequence[str]) -> np.ndarray:
        if self._model is None:
            from sentence_transformers import SentenceTransformer

            self._model = SentenceTransformer(self.name)
            self.width = self._model.get_sentence_embedding_dimension()
        return np.asarray(self._model.encode(list(texts), batch_size=self.batch_size), dtype=np.float32)


_WORKER_ENCODERS: dict[bytes, object] = {}


def encode_batches(factory: Callable[[], object], sub_batch: int = 256) -> Callable[[Iterator[pd.Series]], Iterator[pd.Series]]:
    """Body of an iterator pandas UDF: one encoder per worker process, bounded sub-batches.

    Encoders are kept by their pickled factory in this module, which workers
    import, so tasks that follow each other in a worker share them.
    """
    key = cloudpickle.dumps(factory)

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        if key not in _WORKER_ENCODERS:
            _WORKER_ENCODERS[key] = factory()
        encoder = _WORKER_ENCODERS[key]
        for texts in batches:
            values = texts.fillna("").tolist()
            parts = [encoder.encode(values[i:i + sub_batch]) for i in range(0, len(values), sub_batch)]
            matrix = np.vstack(parts) if parts else np.zeros((0, 0), dtype=np.float32)
            yield pd.Series([row.tolist() for row in matrix], dtype=object)

    return run
