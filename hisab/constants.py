"""Domain constants of the ledger model.

These are the values a ledger uses by default; every operator that needs
one takes it as a parameter defaulting to the value here.
"""

# Taka per EUR used when an expense carries no usable rate, and by the
# monthly summary for all BD spending.
DEFAULT_RATE = 140.0

# Region codes: GER is kept in EUR, BD in taka.
GER = "GER"
BD = "BD"

# Investment record types.
INVESTMENT = "Investment"
RETURN = "Return"

# The interest-free loan category; the only one with a counterparty.
LOAN_CATEGORY = "Karje hasana"

# Year used when a ledger has no dated record at all.
AS_OF_YEAR = 2026

# Default category tree seeded into every ledger: region, category, subcategories.
DEFAULT_CATEGORY_TREE = [
    ("GER", "Food", ["Groceries", "Restaurant"]),
    ("GER", "Transport", ["Fuel", "Ticket"]),
    ("BD", "Food", ["Bazar", "Outside"]),
    ("BD", "Transport", ["Rickshaw", "CNG"]),
]

# Header of the flat CSV ledger file, in column order.
CSV_HEADER = [
    "Record Type",
    "Date",
    "Region",
    "Category",
    "Subcategory",
    "Sub Subcategory",
    "Amount Local",
    "Amount EUR",
    "Rate",
    "Source",
    "Type",
    "Description",
    "Name",
    "Address",
]

# Record types of the flat CSV layout.
INCOME_RECORD = "Income"
EXPENSE_RECORD = "Expense"
INVESTMENT_RECORD = "Investment"

# Entry kinds, in the order they are reported.
KINDS = ("income", "expense", "investment", "deposit")
