"""Rule values that decide what counts as a usable address.

These are data, not logic: each list is written out in full so a reader can
check it at a glance and a caller can pass a different list.
"""

# Address shape accepted by the format check, as a regular expression.
EMAIL_PATTERN = r"^[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}$"

# Java's `$` also matches before a final line terminator (CR, LF, U+0085, ...),
# so the JVM form anchors on the true end of the text with `\z`.
EMAIL_PATTERN_JVM = EMAIL_PATTERN[:-1] + r"\z"

# Built-in disposable-mail domains; a row is blocked when its domain equals one.
DISPOSABLE_DOMAINS = (
    "10minutemail.com",
    "33mail.com",
    "emailondeck.com",
    "getnada.com",
    "guerrillamail.com",
    "maildrop.cc",
    "mailinator.com",
    "temp-mail.org",
    "tempm.com",
    "tempmail.org",
    "throwaway.email",
    "yopmail.com",
)

# Built-in role mailbox names; a row is blocked when its local part equals one.
ROLE_NAMES = (
    "abuse",
    "admin",
    "administrator",
    "contact",
    "help",
    "hostmaster",
    "info",
    "listmaster",
    "marketing",
    "no-reply",
    "noreply",
    "postmaster",
    "sales",
    "security",
    "support",
    "webmaster",
)

# Values that stand for a missing address or phone number, not for a person.
PLACEHOLDER_ADDRESSES = ("unknown@placeholder.example",)
PLACEHOLDER_PHONES = ("0000000000",)

# Lower-cased header labels that name the address column.
EMAIL_ALIASES = ("email", "email address", "e-mail")

# Substrings of a lower-cased header label that mark a category column.
CATEGORY_KEYWORDS = ("industry", "sector", "business", "category", "type")

# Normalized addresses that count as empty after stripping and lower-casing.
EMPTY_ADDRESSES = ("", "nan")

# Whole-field texts that CSV readers of uploaded lists treat as missing values.
CSV_NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Code points that Python's str.strip() removes: the Unicode white space set.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Upload formats the pipeline can read.
READABLE_FORMATS = ("csv", "xlsx", "xls", "json", "parquet")

# Formats whose sheets are combined by the combine and strict-refine jobs.
COMBINE_FORMATS = ("csv", "xlsx", "xls")

# Workbook formats refined file by file.
WORKBOOK_FORMATS = ("xlsx", "xls")

# Most data rows a worksheet holds under its header row.
SHEET_ROW_LIMIT = 1_048_575

# Longest worksheet name a workbook accepts.
SHEET_NAME_MAX = 31

# Status threshold on a 0-100 authentication score.
VALID_SCORE = 75
