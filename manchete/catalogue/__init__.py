"""The article catalogue: sections, keywords, revisions, stories and display details."""
