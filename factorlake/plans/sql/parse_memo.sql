SELECT * FROM doc_bank
