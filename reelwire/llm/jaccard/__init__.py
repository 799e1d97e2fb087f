"""An exact Jaccard self-join of documents on word shingles, using grouped prefix filtering."""
