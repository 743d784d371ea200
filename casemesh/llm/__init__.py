"""Training-data preparation: de-duplication, decontamination, scoring, counting and mixing of text corpora."""
