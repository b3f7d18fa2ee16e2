"""Purchase cashback: request screening, quotes, postings subject to caps, and refund reversals."""
