"""Product master data checks: catalog drift, duplicate listings and the category tree."""
