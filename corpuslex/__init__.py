"""corpuslex: lexing a C subset over large corpora with Spark.

The core operators take and return DataFrames:

* ``tokenize``: one row per token, with line, byte column, class, kept
  lexeme and full length;
* ``token_sequence``: tokens in scan order without positions;
* ``summarize_documents`` / ``summarize_corpus``: the summary block per
  document and accumulated over a corpus or per group;
* ``invalid_tokens`` / ``oversize_tokens``: diagnostic views of a token table;
* ``render_report`` / ``write_report``: the readable listing and summary;
* ``read_corpus``: a folder tree of files as a corpus table.

Ready jobs over the corpus tables live in ``corpuslex.plans``; streaming jobs
in ``corpuslex.streaming``.
"""

from corpuslex.operators.diagnostics import invalid_tokens, oversize_tokens
from corpuslex.operators.summary import summarize_corpus, summarize_documents
from corpuslex.operators.tokens import token_sequence, tokenize

__all__ = [
    "invalid_tokens",
    "oversize_tokens",
    "summarize_corpus",
    "summarize_documents",
    "token_sequence",
    "tokenize",
]
