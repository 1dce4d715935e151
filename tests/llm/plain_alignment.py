"""Reference implementation of cross-tokenizer alignment that encodes one full text at a time."""

import base64
from collections import Counter
from pathlib import Path

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from changeflow.llm.queries import ALIGNED_TOKENIZER_FILES
from tests.llm.brute_force import Texts, token_links


class ReferenceAligner:
    def __init__(self, folder: Path):
        self.files = [folder / name for name in ALIGNED_TOKENIZER_FILES]
        self.a = Tokenizer.from_file(str(self.files[0]))
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_file=str(self.files[1]))
        # The tiktoken rank file has the same vocabulary as A and gives each token's raw bytes.
        lines = map(
            bytes.split,
            self.files[0].with_suffix(".tiktoken").read_bytes().splitlines(),
        )
        self.a_bytes = {int(rank): base64.b64decode(data) for data, rank in lines}

    def b_bytes(self, token_id: int) -> bytes:
        piece = self.b.id_to_piece(token_id)
        if self.b.is_byte(token_id):
            return bytes([int(piece[1:-1], 16)])
        return piece.replace("▁", " ").encode()

    def align(self, text: str | None) -> tuple[list[int], str, list]:
        """Return the counts (A tokens, B tokens, groups, links), serialized groups and links."""
        text = text or ""
        a_ids = self.a.encode(f" {text}", add_special_tokens=False).ids
        a_tokens = [(token_id, self.a_bytes[token_id]) for token_id in a_ids]
        b_tokens = [
            (token_id, self.b_bytes(token_id)) for token_id in self.b.encode(text)
        ]
        if any(
            b"".join(data for _, data in tokens) != f" {text}".encode()
            for tokens in (a_tokens, b_tokens)
        ):
            a_tokens = b_tokens = []
        groups, links = token_links(a_tokens, b_tokens)
        return (
            [len(a_tokens), len(b_tokens), groups.count("|"), len(links)],
            groups,
            links,
        )

    def score(self, texts: Texts) -> list[tuple]:
        """Return each row's id, alignment counts, groups, best-link count and pair count sum."""
        aligned = [(doc_id, *self.align(text)) for doc_id, text in texts]
        pair_counts = Counter(link for *_, links in aligned for link in links)
        max_count_by_b_id = {
            b_id: count for (_, b_id), count in reversed(pair_counts.most_common())
        }
        return [
            (
                *(doc_id, *alignment_counts, groups),
                sum(pair_counts[link] == max_count_by_b_id[link[1]] for link in links),
                sum(pair_counts[link] for link in links),
            )
            for doc_id, alignment_counts, groups, links in aligned
        ]
