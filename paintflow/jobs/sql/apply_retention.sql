SELECT * FROM @attach_model_attributes@
