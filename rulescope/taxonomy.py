"""Controlled vocabularies: document types, topics, regulatory categories and report forms."""

# The document types that are fetched from the publisher.
DOCUMENT_TYPES = ("Rule", "Proposed Rule", "Notice")

# Topic labels for abstracts. Ties resolve to the earlier entry, and the last is the fallback.
TOPICS = (
    "environment",
    "finance",
    "healthcare",
    "transportation",
    "technology",
    "labor",
    "other",
)
OTHER_TOPIC = "other"

# An industry group maps to the first category with a substring match in its lowercased name, even
# inside a word: 'Hospitality' maps to Healthcare, and 'Retail Food' to Trade & Commerce.
CATEGORY_SUBSTRINGS = {
    "Financial Services": (
        "bank",
        "financ",
        "insurance",
        "invest",
        "credit",
        "loan",
        "securities",
    ),
    "Healthcare": ("health", "pharma", "medical", "hospital", "drug", "biotech"),
    "Energy": ("oil", "gas", "petrol", "energy", "electric", "utility", "power"),
    "Transportation": (
        "transport",
        "airline",
        "railroad",
        "trucking",
        "shipping",
        "aviation",
    ),
    "Environmental Regulation": ("waste", "environmental", "chemical", "mining"),
    "Technology & Communications": (
        "software",
        "computer",
        "telecom",
        "electronic",
        "semiconductor",
    ),
    "Trade & Commerce": ("retail", "wholesale", "merchant"),
    "Labor & Employment": ("employment", "staffing", "personnel"),
    "Agriculture": ("agricult", "farm", "food", "livestock"),
}
OTHER_CATEGORY = "Other"

# Maps each document topic to the category that links it to industries.
TOPIC_CATEGORIES = {
    "environment": "Environmental Regulation",
    "finance": "Financial Services",
    "healthcare": "Healthcare",
    "transportation": "Transportation",
    "technology": "Technology & Communications",
    "labor": "Labor & Employment",
}

# The company characteristic type that identifies an industry group.
INDUSTRY_RELATIONSHIP = "sec_industry_group"

# The SEC form types that can be linked to a regulation. Amendments are excluded.
RELATED_FORMS = ("8-K", "10-K", "10-Q")
