"""Promotion analysis: classification, mix, campaigns, bundles and families of similar texts."""
