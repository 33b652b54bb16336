-- Order lines held back from the fact, with the strongest reason.
SELECT * FROM line_quarantine
