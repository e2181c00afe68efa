"""Data quality audits of the staged inputs and of the changes made during cleansing."""
