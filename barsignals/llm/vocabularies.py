"""Load tokenizer definitions. Files are read on the driver and serialized to executors as JSON strings."""

import json
import os
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import pyarrow as pa
from tokenizers import Tokenizer

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer definition in the JSON format of the `tokenizers` library."""

    definition: str

    def __getstate__(self) -> dict[str, str]:
        return {"definition": self.definition}

    def settings(self) -> dict:
        return json.loads(self.definition)

    def pieces(self) -> pa.Array:
        """Return the token strings indexed by id, including special tokens. Unused ids are null."""
        settings = self.settings()
        id_to_piece = {
            token_id: piece for piece, token_id in settings["model"]["vocab"].items()
        }
        id_to_piece |= {
            token["id"]: token["content"] for token in settings["added_tokens"]
        }
        return pa.array(map(id_to_piece.get, range(max(id_to_piece) + 1)), pa.string())

    @cached_property
    def tokenizer(self) -> Tokenizer:
        """The tokenizer, with truncation and padding disabled. Parallelism is off by default, as Spark handles it."""
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def special_tokens(self) -> list[str]:
        """Return the added tokens. Raise if any contains or strips whitespace, since texts are split on whitespace."""
        added = self.settings()["added_tokens"]
        if any(
            token["lstrip"]
            or token["rstrip"]
            or token["content"].split() != [token["content"]]
            for token in added
        ):
            raise ValueError("added tokens must not hold or strip white space")
        return [token["content"] for token in added]


def read_vocabulary(filename: str, directory: str | None = None) -> Vocabulary:
    """Load a tokenizer file from `directory`, which defaults to the `TOKENIZER_DIR` environment variable."""
    return Vocabulary(
        Path(directory or os.environ[TOKENIZER_DIR_ENV_VAR], filename).read_text(
            encoding="utf-8"
        )
    )
