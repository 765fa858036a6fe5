SELECT * FROM doc_pc
