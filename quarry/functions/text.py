"""Tokenizer patterns (Java regular expressions, evaluated inside the JVM)."""

# Runs of Unicode white space, plus the information separators U+001C..U+001F
# that general-purpose whitespace splitting also treats as gaps.
WHITESPACE_RUN = r"(?U)[\s\x1c-\x1f]+"

# Runs of characters that are not letters, numbers (superscripts included)
# or the underscore.  Combining marks are not in the class, so they split.
NON_WORD_RUN = r"[^\p{L}\p{N}_]+"
