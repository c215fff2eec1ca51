"""Made-up documents with awkward texts, shared by the tests of the corpus operators."""

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, fingerprint string, quality string"

TEXTS = [
    None, "", " \n\t ", "word", "A b C d e", "two  spaces and\ttabs\r\nand lines\n\nend ", "é ü ß Ünïcödé 漢字 नमस्ते 🎉🎉",
    "don't we'll I'd 12345 67,890.12 <|endoftext|> #$%&", "\x1c odd \x85 space here wide", "x" * 5000, "a " * 3000,
    "One line.\nOne line.\nOne line.\nAnother.", "MIT License; Apache-license\n(GNU) General Public License v3. mit license",
    " ".join(f"word{i % 97}x{i % 89}" for i in range(20_000)),
]


def odd_documents(spark):
    """One row per text, then repeated rows, equal texts under other ids and columns with clashing names."""
    rows = [(i * 10, t, "en" if i % 2 else None, None, 1, "theirs", "theirs") for i, t in enumerate(TEXTS)]
    rows += [rows[5], rows[5], (7, TEXTS[4], "fr", "s", None, None, None), (8, TEXTS[4], None, "s", 0, None, None)]
    return spark.createDataFrame(rows, SCHEMA)
