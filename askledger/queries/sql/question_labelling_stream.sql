SELECT * FROM {{question_labelling}}
